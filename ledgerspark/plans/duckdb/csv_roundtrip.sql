-- Accounts after a CSV round trip: text trimmed, empty text NULL.
SELECT id, age, nullif(trim(country), '') AS country, nullif(trim(first_name), '') AS first_name, nullif(trim(last_name), '') AS last_name
FROM accounts
