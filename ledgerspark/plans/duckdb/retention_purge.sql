-- Rows before and rows removed with 2017-01-01 as the first day kept.
WITH dated AS (
    SELECT 'account_txns' AS "table", id, transaction_date AS text FROM account_txns
    UNION ALL SELECT 'txn_redelivery', id, transaction_date FROM txn_redelivery
    UNION ALL SELECT 'txn_csv_lines', id, CAST(transaction_date AS VARCHAR) FROM {{csv_import_transactions}}
), marked AS (
    SELECT "table", id,
           coalesce(CASE WHEN regexp_full_match(trim(text), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(text) AS DATE) END < DATE '2017-01-01', false) AS expired
    FROM dated
), gone AS (
    SELECT id FROM marked WHERE id IS NOT NULL GROUP BY id HAVING bool_and(expired)
)
SELECT 'account_txns' AS "table", (SELECT count(*) FROM account_txns) AS rows_before, (SELECT count(*) FROM marked WHERE expired AND "table" = 'account_txns') AS removed
UNION ALL SELECT 'txn_redelivery', (SELECT count(*) FROM txn_redelivery), (SELECT count(*) FROM marked WHERE expired AND "table" = 'txn_redelivery')
UNION ALL SELECT 'txn_csv_lines', (SELECT count(*) FROM txn_csv_lines), (SELECT count(*) FROM marked WHERE expired AND "table" = 'txn_csv_lines')
UNION ALL SELECT 'accounts', (SELECT count(*) FROM accounts), (SELECT count(*) FROM accounts WHERE id IN (SELECT id FROM gone))
