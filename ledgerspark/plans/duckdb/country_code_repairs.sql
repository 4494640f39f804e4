-- Accounts whose country matches no abbreviation exactly, with the abbreviation it equals once trimmed and upper-cased.
SELECT a.id, a.country, c.abbreviation AS repaired_country, c.country_full_name
FROM accounts a
LEFT JOIN country_abbreviation c ON c.abbreviation = upper(trim(a.country))
WHERE NOT EXISTS (SELECT 1 FROM country_abbreviation x WHERE x.abbreviation = a.country)
