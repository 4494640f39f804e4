-- Transactions booked outside the holder's country.
WITH tx AS (
    SELECT id, account_type, CAST(amount AS DECIMAL(18,2)) AS amount, country,
           CASE WHEN regexp_full_match(trim(transaction_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(trim(transaction_date) AS DATE) END AS transaction_date
    FROM account_txns
)
SELECT t.id, count(*) AS transactions, CAST(sum(t.amount) AS DOUBLE) AS total_amount, count(DISTINCT t.country) AS countries
FROM tx t JOIN accounts a ON a.id = t.id
WHERE t.country IS NOT NULL AND a.country IS NOT NULL AND t.country <> a.country GROUP BY t.id
