-- Feed rows delivered more than once.
SELECT id, account_type, amount, country, transaction_date, count(*) AS copies FROM account_txns
GROUP BY id, account_type, amount, country, transaction_date HAVING count(*) >= 2
