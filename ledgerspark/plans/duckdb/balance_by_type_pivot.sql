-- Balance per documented type for holders.
WITH tx AS (
    SELECT id, account_type, CAST(amount AS DECIMAL(18,2)) AS amount, country,
           CASE WHEN regexp_full_match(trim(transaction_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(trim(transaction_date) AS DATE) END AS transaction_date
    FROM account_txns
)
SELECT t.id,
       CAST(coalesce(sum(amount) FILTER (WHERE account_type = 'Personal'), 0) AS DOUBLE) AS Personal,
       CAST(coalesce(sum(amount) FILTER (WHERE account_type = 'Professional'), 0) AS DOUBLE) AS Professional,
       CAST(coalesce(sum(amount) FILTER (WHERE account_type = 'Business'), 0) AS DOUBLE) AS Business
FROM tx t WHERE EXISTS (SELECT 1 FROM accounts a WHERE a.id = t.id) GROUP BY t.id
