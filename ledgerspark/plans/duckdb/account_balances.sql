-- Balance and latest valid booking date per id.
WITH tx AS (
    SELECT id, account_type, CAST(amount AS DECIMAL(18,2)) AS amount, country,
           CASE WHEN regexp_full_match(trim(transaction_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(trim(transaction_date) AS DATE) END AS transaction_date
    FROM account_txns
)
SELECT id, max(transaction_date) AS latest_date, CAST(sum(amount) AS DOUBLE) AS balance FROM tx GROUP BY id
