-- Transactions per account other than one account type, with the holder's name.
WITH counts AS (
    SELECT id, count(*) AS cnt
    FROM transactions
    WHERE account_type IS NOT NULL AND account_type <> :account_type
    GROUP BY id
)
SELECT c.id, a.first_name, a.last_name, c.cnt
FROM counts c
JOIN accounts a ON a.id = c.id
