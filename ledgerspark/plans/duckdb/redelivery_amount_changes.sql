-- Surplus feed rows of the 2021 slice paired with surplus redelivered rows of the same
-- id, type, country and date, in amount order, where both sides have as many surplus rows;
-- each copy is paired, then equal pairs are counted.
WITH a AS (SELECT id, account_type, amount, country, transaction_date, count(*) AS n
           FROM account_txns WHERE transaction_date LIKE '2021%' GROUP BY ALL),
     e AS (SELECT id, account_type, amount, country, transaction_date, count(*) AS n
           FROM txn_redelivery GROUP BY ALL),
     d AS (
    SELECT coalesce(a.id, e.id) AS id,
           coalesce(a.account_type, e.account_type) AS account_type,
           coalesce(a.amount, e.amount) AS amount,
           coalesce(a.country, e.country) AS country,
           coalesce(a.transaction_date, e.transaction_date) AS transaction_date,
           coalesce(a.n, 0) AS n_feed, coalesce(e.n, 0) AS n_extract
    FROM a FULL JOIN e
      ON a.id IS NOT DISTINCT FROM e.id AND a.account_type IS NOT DISTINCT FROM e.account_type
     AND a.amount IS NOT DISTINCT FROM e.amount AND a.country IS NOT DISTINCT FROM e.country
     AND a.transaction_date IS NOT DISTINCT FROM e.transaction_date
),
f AS (
    SELECT id, account_type, country, transaction_date, amount,
           row_number() OVER (PARTITION BY id, account_type, country, transaction_date ORDER BY amount) AS rk,
           count(*) OVER (PARTITION BY id, account_type, country, transaction_date) AS k
    FROM (SELECT d.*, unnest(range(n_feed - n_extract)) AS c FROM d WHERE amount IS NOT NULL AND n_feed > n_extract)
),
x AS (
    SELECT id, account_type, country, transaction_date, amount,
           row_number() OVER (PARTITION BY id, account_type, country, transaction_date ORDER BY amount) AS rk,
           count(*) OVER (PARTITION BY id, account_type, country, transaction_date) AS k
    FROM (SELECT d.*, unnest(range(n_extract - n_feed)) AS c FROM d WHERE amount IS NOT NULL AND n_extract > n_feed)
)
SELECT f.id, f.account_type, f.country, f.transaction_date,
       CAST(CAST(f.amount AS DECIMAL(18,2)) AS DOUBLE) AS feed_amount,
       CAST(CAST(x.amount AS DECIMAL(18,2)) AS DOUBLE) AS redelivered_amount,
       CAST(CAST(x.amount AS DECIMAL(18,2)) - CAST(f.amount AS DECIMAL(18,2)) AS DOUBLE) AS amount_change,
       count(*) AS copies
FROM f JOIN x
  ON f.id IS NOT DISTINCT FROM x.id AND f.account_type IS NOT DISTINCT FROM x.account_type
 AND f.country IS NOT DISTINCT FROM x.country AND f.transaction_date IS NOT DISTINCT FROM x.transaction_date
 AND f.rk = x.rk AND f.k = x.k
GROUP BY ALL
