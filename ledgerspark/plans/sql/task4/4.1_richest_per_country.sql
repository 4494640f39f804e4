-- The holder with the largest balance in each holder country, with the country's full name.
WITH balances AS (
    SELECT id, CAST(sum(amount) AS DOUBLE) AS total_amount
    FROM transactions
    GROUP BY id
), ranked AS (
    SELECT a.first_name,
           a.last_name,
           b.total_amount,
           c.country_full_name,
           row_number() OVER (PARTITION BY a.country ORDER BY b.total_amount DESC NULLS LAST, a.id) AS rn
    FROM balances b
    JOIN accounts a ON a.id = b.id
    JOIN country_abbreviation c ON a.country = c.abbreviation
)
SELECT first_name, last_name, total_amount, country_full_name
FROM ranked
WHERE rn = 1
