-- Distinct holder name pairs, first name descending.
SELECT DISTINCT first_name, last_name
FROM accounts
ORDER BY first_name DESC NULLS LAST, last_name ASC NULLS FIRST
