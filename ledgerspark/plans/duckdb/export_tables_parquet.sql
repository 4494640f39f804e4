-- Rows written per converted table: every stored row, repeats included.
SELECT 'accounts' AS "table", count(*) AS rows FROM accounts
UNION ALL SELECT 'account_txns', count(*) FROM account_txns
UNION ALL SELECT 'country_abbreviation', count(*) FROM country_abbreviation
