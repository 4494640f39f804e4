-- The account overview over accepted landed lines, files landed again left out.
WITH account_txns AS (
    SELECT l.id, l.account_type, l.amount, l.country, CAST(l.transaction_date AS VARCHAR) AS transaction_date
    FROM {{csv_import_transactions}} l
    WHERE NOT EXISTS (SELECT 1 FROM {{relanded_files}} r WHERE r.file_name = l.file_name)
)
SELECT * FROM {{account_overview}}
