-- Exact mean per id and year.
WITH tx AS (
    SELECT id, account_type, CAST(amount AS DECIMAL(18,2)) AS amount, country,
           CASE WHEN regexp_full_match(trim(transaction_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(trim(transaction_date) AS DATE) END AS transaction_date
    FROM account_txns
)
SELECT id, CAST(year(transaction_date) AS INTEGER) AS year,
       CAST(sign(sum(amount)) * ((2 * abs(CAST(sum(amount) * 100 AS BIGINT)) + count(amount)) // (2 * count(amount))) AS DOUBLE) / 100 AS avg_amount
FROM tx WHERE transaction_date IS NOT NULL GROUP BY id, year(transaction_date)
