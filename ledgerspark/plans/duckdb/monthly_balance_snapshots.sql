-- Running balance per id at every month of its dated span.
WITH tx AS (
    SELECT id, account_type, CAST(amount AS DECIMAL(18,2)) AS amount, country,
           CASE WHEN regexp_full_match(trim(transaction_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(trim(transaction_date) AS DATE) END AS transaction_date
    FROM account_txns
)
, m AS (SELECT id, CAST(date_trunc('month', transaction_date) AS DATE) AS month, coalesce(sum(amount), 0) AS total
           FROM tx WHERE transaction_date IS NOT NULL GROUP BY ALL),
s AS (SELECT id, min(month) AS f, max(month) AS l FROM m GROUP BY id),
g AS (SELECT id, CAST(unnest(generate_series(CAST(f AS TIMESTAMP), CAST(l AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month FROM s),
j AS (SELECT g.id, g.month, coalesce(m.total, 0) AS total FROM g LEFT JOIN m ON g.id IS NOT DISTINCT FROM m.id AND g.month = m.month)
SELECT id, month, CAST(total AS DOUBLE) AS month_total,
       CAST(sum(total) OVER (PARTITION BY id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS balance
FROM j
