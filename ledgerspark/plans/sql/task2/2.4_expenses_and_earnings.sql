-- Lifetime expenses (as a positive number) and earnings per account holder.
WITH totals AS (
    SELECT id,
           CAST(abs(coalesce(sum(CASE WHEN amount < 0 THEN amount END), 0)) AS DOUBLE) AS expenses,
           CAST(coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0) AS DOUBLE) AS earnings
    FROM transactions
    GROUP BY id
)
SELECT t.id, a.first_name, a.last_name, t.expenses, t.earnings
FROM totals t
JOIN accounts a ON a.id = t.id
