-- Holders, transactions and money per age band of the holder.
WITH per_id AS (
    SELECT id, count(*) AS transactions, count(*) FILTER (WHERE account_type = 'Professional') AS typed,
           sum(CAST(amount AS DECIMAL(18,2))) AS total
    FROM account_txns WHERE id IS NOT NULL GROUP BY id
),
holders AS (
    SELECT id, CASE WHEN age BETWEEN 0 AND 17 THEN 'under 18'
                    WHEN age BETWEEN 18 AND 25 THEN '18-25'
                    WHEN age BETWEEN 26 AND 40 THEN '26-40'
                    WHEN age BETWEEN 41 AND 65 THEN '41-65'
                    WHEN age >= 66 THEN 'over 65'
                    ELSE 'unknown' END AS age_band
    FROM accounts
)
SELECT h.age_band, count(*) AS holders, count(p.id) AS active_holders,
       coalesce(sum(p.transactions), 0)::BIGINT AS transactions, coalesce(sum(p.typed), 0)::BIGINT AS typed_transactions,
       coalesce(CAST(sum(p.total) AS DOUBLE), 0.0) AS total_amount
FROM holders h LEFT JOIN per_id p ON p.id = h.id
GROUP BY h.age_band
