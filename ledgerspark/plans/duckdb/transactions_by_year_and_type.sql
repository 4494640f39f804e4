-- Transactions per year and type.
WITH tx AS (
    SELECT id, account_type, CAST(amount AS DECIMAL(18,2)) AS amount, country,
           CASE WHEN regexp_full_match(trim(transaction_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(trim(transaction_date) AS DATE) END AS transaction_date
    FROM account_txns
)
SELECT CAST(year(transaction_date) AS INTEGER) AS year, account_type, count(*) AS transactions,
       CAST(sum(amount) AS DOUBLE) AS total_amount, count(DISTINCT id) AS accounts
FROM tx GROUP BY year(transaction_date), account_type
