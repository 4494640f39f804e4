-- Distinct accounts with at least one transaction of each account type.
SELECT account_type,
       count(DISTINCT id) AS cnt
FROM transactions
GROUP BY account_type
