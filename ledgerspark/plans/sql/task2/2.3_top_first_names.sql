-- The :top_names most frequent first names; a NULL name counts 0.
SELECT first_name,
       count(first_name) AS cnt
FROM accounts
GROUP BY first_name
ORDER BY cnt DESC, first_name ASC NULLS LAST
LIMIT :top_names
