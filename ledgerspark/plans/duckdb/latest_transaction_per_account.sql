-- Latest dated transaction per holder.
WITH tx AS (
    SELECT id, account_type, CAST(amount AS DECIMAL(18,2)) AS amount, country,
           CASE WHEN regexp_full_match(trim(transaction_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(trim(transaction_date) AS DATE) END AS transaction_date
    FROM account_txns
)
, r AS (SELECT t.id, a.first_name, a.last_name, t.transaction_date, CAST(t.amount AS DOUBLE) AS amount, t.account_type, t.country,
             row_number() OVER (PARTITION BY t.id ORDER BY t.transaction_date DESC, t.amount DESC NULLS LAST, t.account_type ASC NULLS FIRST, t.country ASC NULLS FIRST) AS rn
      FROM tx t JOIN accounts a ON a.id = t.id WHERE t.transaction_date IS NOT NULL)
SELECT id, first_name, last_name, transaction_date, amount, account_type, country FROM r WHERE rn = 1
