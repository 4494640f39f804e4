-- Professional transactions of holders under 26, per holder.
WITH tx AS (
    SELECT id, account_type, CAST(amount AS DECIMAL(18,2)) AS amount, country,
           CASE WHEN regexp_full_match(trim(transaction_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(trim(transaction_date) AS DATE) END AS transaction_date
    FROM account_txns
)
SELECT a.id AS account_id, a.first_name, a.last_name, a.age, a.country, count(*) AS violations, CAST(sum(t.amount) AS DOUBLE) AS total_amount
FROM tx t JOIN accounts a ON a.id = t.id WHERE t.account_type = 'Professional' AND a.age < 26
GROUP BY a.id, a.first_name, a.last_name, a.age, a.country
