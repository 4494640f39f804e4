-- Account holders whose age lies in [:low, :high].
SELECT id,
       first_name,
       last_name,
       age,
       country
FROM accounts
WHERE age BETWEEN :low AND :high
