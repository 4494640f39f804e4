-- Feed ids with no account.
WITH tx AS (
    SELECT id, account_type, CAST(amount AS DECIMAL(18,2)) AS amount, country,
           CASE WHEN regexp_full_match(trim(transaction_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(trim(transaction_date) AS DATE) END AS transaction_date
    FROM account_txns
)
SELECT id, count(*) AS rows, CAST(sum(amount) AS DOUBLE) AS total_amount FROM tx t
WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.id = t.id) GROUP BY id
