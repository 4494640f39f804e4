-- Accounts whose country matches no abbreviation exactly.
SELECT id, country FROM accounts a WHERE NOT EXISTS (SELECT 1 FROM country_abbreviation c WHERE c.abbreviation = a.country)
