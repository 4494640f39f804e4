-- The :top_accounts accounts with the largest sum of strictly positive amounts.
SELECT id,
       CAST(sum(amount) AS DOUBLE) AS total_amount
FROM transactions
WHERE amount > 0
GROUP BY id
ORDER BY total_amount DESC, id ASC NULLS FIRST
LIMIT :top_accounts
