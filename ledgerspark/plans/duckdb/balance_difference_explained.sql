-- Differing 2021 balances, split by surplus rows of the feed and of the extract.
WITH f AS (SELECT *, CAST(amount AS DECIMAL(18,2)) AS money FROM account_txns WHERE transaction_date LIKE '2021%'),
     e AS (SELECT *, CAST(amount AS DECIMAL(18,2)) AS money FROM txn_redelivery WHERE transaction_date LIKE '2021%'),
     fb AS (SELECT id, CAST(sum(money) AS DOUBLE) AS balance FROM f GROUP BY id),
     eb AS (SELECT id, CAST(sum(money) AS DOUBLE) AS balance FROM e GROUP BY id),
     balances AS (SELECT coalesce(fb.id, eb.id) AS id, fb.balance AS feed_balance, eb.balance AS extract_balance
                  FROM (SELECT *, 1 AS there FROM fb) fb FULL JOIN (SELECT *, 1 AS there FROM eb) eb ON fb.id IS NOT DISTINCT FROM eb.id
                  WHERE fb.there IS NULL OR eb.there IS NULL OR fb.balance IS DISTINCT FROM eb.balance),
     missing AS (SELECT id, account_type, country, transaction_date, money FROM (
                     SELECT id, account_type, amount, country, transaction_date, money FROM f
                     EXCEPT ALL SELECT id, account_type, amount, country, transaction_date, money FROM e)),
     added AS (SELECT id, account_type, country, transaction_date, money FROM (
                   SELECT id, account_type, amount, country, transaction_date, money FROM e
                   EXCEPT ALL SELECT id, account_type, amount, country, transaction_date, money FROM f)),
     groups AS (SELECT id, sum(gone) AS gone, sum(come) AS come, sum(gone_money) AS gone_money, sum(come_money) AS come_money
                FROM (SELECT id, account_type, country, transaction_date, 1 AS gone, 0 AS come, coalesce(money, 0) AS gone_money, 0 AS come_money FROM missing
                      UNION ALL
                      SELECT id, account_type, country, transaction_date, 0, 1, 0, coalesce(money, 0) FROM added)
                GROUP BY id, account_type, country, transaction_date),
     parts AS (SELECT id, sum(come_money - gone_money) FILTER (WHERE gone = come) AS amended,
                      -sum(gone_money) FILTER (WHERE gone <> come) AS missing, sum(come_money) FILTER (WHERE gone <> come) AS added
               FROM groups GROUP BY id)
SELECT b.id, feed_balance, extract_balance,
       CAST(coalesce(amended, 0) + coalesce(missing, 0) + coalesce(added, 0) AS DOUBLE) AS difference,
       CAST(coalesce(amended, 0) AS DOUBLE) AS by_amended,
       CAST(coalesce(missing, 0) AS DOUBLE) AS by_missing,
       CAST(coalesce(added, 0) AS DOUBLE) AS by_new
FROM balances b LEFT JOIN parts p ON p.id IS NOT DISTINCT FROM b.id
