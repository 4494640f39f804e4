-- Rows whose copies differ between the feed's 2021 slice and the redelivered extract.
WITH a AS (SELECT id, account_type, amount, country, transaction_date, count(*) AS n
           FROM account_txns WHERE transaction_date LIKE '2021%' GROUP BY ALL),
     e AS (SELECT id, account_type, amount, country, transaction_date, count(*) AS n
           FROM txn_redelivery GROUP BY ALL)
SELECT coalesce(a.id, e.id) AS id,
       CASE WHEN a.n IS NULL THEN e.account_type ELSE a.account_type END AS account_type,
       CASE WHEN a.n IS NULL THEN e.amount ELSE a.amount END AS amount,
       CASE WHEN a.n IS NULL THEN e.country ELSE a.country END AS country,
       CASE WHEN a.n IS NULL THEN e.transaction_date ELSE a.transaction_date END AS transaction_date,
       coalesce(a.n, 0) AS total_actual, coalesce(e.n, 0) AS total_expected
FROM a FULL JOIN e
  ON a.id IS NOT DISTINCT FROM e.id AND a.account_type IS NOT DISTINCT FROM e.account_type
 AND a.amount IS NOT DISTINCT FROM e.amount AND a.country IS NOT DISTINCT FROM e.country
 AND a.transaction_date IS NOT DISTINCT FROM e.transaction_date
WHERE coalesce(a.n, 0) <> coalesce(e.n, 0)
