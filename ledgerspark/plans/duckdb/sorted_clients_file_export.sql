-- Distinct name pairs in file order: first name descending (NULL last), last name ascending (NULL first).
SELECT DISTINCT first_name, last_name FROM accounts
ORDER BY first_name DESC NULLS LAST, last_name ASC NULLS FIRST
