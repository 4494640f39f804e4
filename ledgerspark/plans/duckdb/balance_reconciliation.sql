-- (id, balance) rows that differ between the feed's and the extract's 2021 balances.
WITH a AS (SELECT id, CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS balance
           FROM account_txns WHERE transaction_date LIKE '2021%' GROUP BY id),
     e AS (SELECT id, CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS balance
           FROM txn_redelivery WHERE transaction_date LIKE '2021%' GROUP BY id),
     u AS (SELECT id, balance, 1 AS x, 0 AS y FROM a UNION ALL SELECT id, balance, 0, 1 FROM e)
SELECT id, balance, CAST(sum(x) AS BIGINT) AS total_actual, CAST(sum(y) AS BIGINT) AS total_expected
FROM u GROUP BY id, balance HAVING sum(x) <> sum(y)
