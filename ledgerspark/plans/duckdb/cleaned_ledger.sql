WITH repaired AS (
    SELECT id, lower(trim(account_type, ' ')) AS kind, CAST(amount AS DECIMAL(18, 2)) AS amount, country,
           CASE WHEN regexp_full_match(trim(transaction_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(trim(transaction_date, ' ') AS DATE) END AS transaction_date
    FROM account_txns
    WHERE id IN (SELECT id FROM accounts)
)
SELECT id, upper(kind[1]) || kind[2:] AS account_type, amount, country, transaction_date, count(*) AS copies
FROM repaired
WHERE kind IN ('personal', 'professional', 'business') AND amount IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY ALL
