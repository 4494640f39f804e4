-- Every :account_type transaction of a holder younger than :min_age.
SELECT a.id AS account_id,
       a.first_name,
       a.last_name,
       a.age,
       a.country,
       t.id,
       CAST(t.amount AS DOUBLE) AS amount,
       t.account_type,
       t.transaction_date
FROM transactions t
JOIN accounts a ON a.id = t.id
WHERE t.account_type = :account_type
  AND a.age < :min_age
