-- Balance per account and account type, with holder details and the country's full name.
WITH totals AS (
    SELECT id, account_type, CAST(sum(amount) AS DOUBLE) AS total_amount
    FROM transactions
    GROUP BY id, account_type
)
SELECT t.id,
       a.first_name,
       a.last_name,
       a.age,
       c.country_full_name,
       t.account_type,
       t.total_amount
FROM totals t
JOIN accounts a ON a.id = t.id
JOIN country_abbreviation c ON a.country = c.abbreviation
