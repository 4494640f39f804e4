-- Three most frequent first names per holder country.
WITH n AS (SELECT a.country, c.country_full_name, a.first_name, count(*) AS cnt
           FROM accounts a JOIN country_abbreviation c ON c.abbreviation = a.country
           WHERE a.first_name IS NOT NULL GROUP BY ALL),
r AS (SELECT country_full_name, CAST(row_number() OVER (PARTITION BY country ORDER BY cnt DESC, first_name) AS INTEGER) AS rank_no, first_name, cnt FROM n)
SELECT * FROM r WHERE rank_no <= 3
