-- Holders ranked by latest date, number of transactions and turnover.
WITH tx AS (
    SELECT id, CAST(amount AS DECIMAL(18,2)) AS amount,
           CASE WHEN regexp_full_match(trim(transaction_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(trim(transaction_date) AS DATE) END AS day
    FROM account_txns
), active AS (
    SELECT id, max(day) AS last_date, count(*) AS transactions, coalesce(sum(abs(amount)), 0) AS turnover
    FROM tx WHERE day IS NOT NULL AND id IN (SELECT id FROM accounts WHERE id IS NOT NULL) GROUP BY id
)
SELECT id, last_date, transactions, CAST(turnover AS DOUBLE) AS turnover,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_date) - 1) // count(*) OVER () AS INT) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY transactions) - 1) // count(*) OVER () AS INT) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY turnover) - 1) // count(*) OVER () AS INT) AS money
FROM active
