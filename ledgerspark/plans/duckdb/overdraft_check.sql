-- Landed transactions against the sum of all earlier bookings of their account.
WITH booked AS (
    SELECT id, day, sum(amount) AS amount
    FROM (
        SELECT id, CAST(amount AS DECIMAL(18,2)) AS amount,
               CASE WHEN regexp_full_match(trim(transaction_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    THEN TRY_CAST(trim(transaction_date) AS DATE) END AS day
        FROM account_txns
    ) GROUP BY id, day
), asked AS (
    SELECT l.id, l.transaction_date, coalesce(sum(b.amount), 0) AS balance
    FROM (SELECT DISTINCT id, transaction_date FROM {{csv_import_transactions}} WHERE id IS NOT NULL AND transaction_date IS NOT NULL) l
    LEFT JOIN booked b ON b.id = l.id AND b.day < l.transaction_date
    GROUP BY l.id, l.transaction_date
)
SELECT l.file_name, l.line_no, l.id, l.amount, l.transaction_date, CAST(a.balance AS DOUBLE) AS balance_before,
       CASE WHEN l.amount IS NOT NULL AND a.balance IS NOT NULL THEN l.amount < 0 AND l.amount + a.balance < 0 END AS overdrawn
FROM {{csv_import_transactions}} l LEFT JOIN asked a ON a.id = l.id AND a.transaction_date = l.transaction_date
