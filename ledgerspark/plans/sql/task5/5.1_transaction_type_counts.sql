-- Transactions (rows with an id, not distinct accounts) per account type.
SELECT account_type,
       count(id) AS cnt
FROM transactions
GROUP BY account_type
