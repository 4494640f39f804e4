-- Active days and the longest gap between consecutive active days per id.
WITH tx AS (
    SELECT id, account_type, CAST(amount AS DECIMAL(18,2)) AS amount, country,
           CASE WHEN regexp_full_match(trim(transaction_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(trim(transaction_date) AS DATE) END AS transaction_date
    FROM account_txns
)
, d AS (SELECT DISTINCT id, transaction_date AS day FROM tx WHERE id IS NOT NULL AND transaction_date IS NOT NULL),
g AS (SELECT id, day, lag(day) OVER (PARTITION BY id ORDER BY day) AS previous FROM d),
r AS (SELECT id, day, previous, CAST(day - previous AS INTEGER) AS gap,
             row_number() OVER (PARTITION BY id ORDER BY (day - previous) DESC NULLS LAST, day) AS rn FROM g),
c AS (SELECT id, count(*) AS active_days, CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap_days FROM r GROUP BY id)
SELECT c.id, c.active_days, c.longest_gap_days, r.previous AS gap_start, CASE WHEN r.previous IS NOT NULL THEN r.day END AS gap_end
FROM c JOIN r ON r.id = c.id AND r.rn = 1
