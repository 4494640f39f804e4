-- Balances over the restated ledger, compared with those over the feed.
WITH after_rows AS (
    SELECT id, CAST(amount AS DECIMAL(18,2)) AS amount,
           CASE WHEN regexp_full_match(trim(transaction_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(trim(transaction_date) AS DATE) END AS day
    FROM {{restated_ledger}}
), refreshed AS (
    SELECT id, max(day) AS latest_date, CAST(sum(amount) AS DOUBLE) AS balance FROM after_rows GROUP BY id
)
SELECT r.id, r.latest_date, r.balance,
       NOT EXISTS (SELECT 1 FROM {{account_balances}} b
                   WHERE b.id IS NOT DISTINCT FROM r.id AND b.latest_date IS NOT DISTINCT FROM r.latest_date AND b.balance IS NOT DISTINCT FROM r.balance) AS changed
FROM refreshed r
