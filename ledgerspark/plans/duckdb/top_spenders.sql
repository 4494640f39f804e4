-- Ten ids with the largest expenses.
WITH tx AS (
    SELECT id, account_type, CAST(amount AS DECIMAL(18,2)) AS amount, country,
           CASE WHEN regexp_full_match(trim(transaction_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(trim(transaction_date) AS DATE) END AS transaction_date
    FROM account_txns
)
SELECT id, CAST(abs(sum(amount)) AS DOUBLE) AS total_expenses FROM tx WHERE amount < 0 GROUP BY id
ORDER BY total_expenses DESC, id ASC NULLS FIRST LIMIT 10
