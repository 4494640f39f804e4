-- Account ids on two or more rows.
SELECT id, count(*) AS copies FROM accounts GROUP BY id HAVING count(*) >= 2
