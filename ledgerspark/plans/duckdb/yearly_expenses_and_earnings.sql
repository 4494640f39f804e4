-- Expenses and earnings per holder and year.
WITH tx AS (
    SELECT id, account_type, CAST(amount AS DECIMAL(18,2)) AS amount, country,
           CASE WHEN regexp_full_match(trim(transaction_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(trim(transaction_date) AS DATE) END AS transaction_date
    FROM account_txns
)
SELECT t.id, CAST(year(transaction_date) AS INTEGER) AS year, a.first_name, a.last_name,
       CAST(abs(coalesce(sum(amount) FILTER (WHERE amount < 0), 0)) AS DOUBLE) AS expenses,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DOUBLE) AS earnings
FROM tx t JOIN accounts a ON a.id = t.id WHERE transaction_date IS NOT NULL
GROUP BY t.id, year(transaction_date), a.first_name, a.last_name
