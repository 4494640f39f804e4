-- Ten ids with the most rows and their share.
SELECT id, count(*) AS transactions, count(*) / (SELECT count(*) FROM account_txns) AS share
FROM account_txns WHERE id IS NOT NULL GROUP BY id ORDER BY transactions DESC, id LIMIT 10
