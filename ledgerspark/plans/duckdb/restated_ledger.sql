SELECT id, account_type, amount, country, transaction_date
FROM account_txns WHERE transaction_date IS NULL OR NOT starts_with(transaction_date, '2021')
UNION ALL
SELECT id, account_type, amount, country, transaction_date
FROM txn_redelivery WHERE starts_with(transaction_date, '2021')
