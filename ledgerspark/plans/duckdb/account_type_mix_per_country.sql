-- Distinct accounts per documented type and holder country.
SELECT a.country,
       count(DISTINCT t.id) FILTER (WHERE t.account_type = 'Personal') AS Personal,
       count(DISTINCT t.id) FILTER (WHERE t.account_type = 'Professional') AS Professional,
       count(DISTINCT t.id) FILTER (WHERE t.account_type = 'Business') AS Business
FROM account_txns t JOIN accounts a ON a.id = t.id GROUP BY a.country
