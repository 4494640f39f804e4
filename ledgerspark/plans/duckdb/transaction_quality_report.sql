-- Feed rows breaking each expectation.
WITH tx AS (
    SELECT id, account_type, CAST(amount AS DECIMAL(18,2)) AS amount, country,
           CASE WHEN regexp_full_match(trim(transaction_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(trim(transaction_date) AS DATE) END AS transaction_date
    FROM account_txns
)
SELECT 'null_id' AS issue, count(*) FILTER (WHERE id IS NULL) AS rows FROM account_txns
UNION ALL SELECT 'orphan_id', count(*) FROM account_txns t WHERE t.id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.id = t.id)
UNION ALL SELECT 'null_account_type', count(*) FILTER (WHERE account_type IS NULL) FROM account_txns
UNION ALL SELECT 'unknown_account_type', count(*) FILTER (WHERE account_type IS NOT NULL AND account_type NOT IN ('Personal', 'Professional', 'Business')) FROM account_txns
UNION ALL SELECT 'null_amount', count(*) FILTER (WHERE amount IS NULL) FROM account_txns
UNION ALL SELECT 'null_date', count(*) FILTER (WHERE transaction_date IS NULL) FROM account_txns
UNION ALL SELECT 'bad_date', count(*) FROM account_txns r WHERE r.transaction_date IS NOT NULL
      AND NOT coalesce(regexp_full_match(trim(r.transaction_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(trim(r.transaction_date) AS DATE) IS NOT NULL, false)
UNION ALL SELECT 'repeated_row', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM account_txns GROUP BY id, account_type, amount, country, transaction_date)
