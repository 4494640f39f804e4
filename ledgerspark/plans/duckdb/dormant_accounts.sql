-- Accounts with no transaction.
SELECT id, age, country, first_name, last_name FROM accounts a WHERE NOT EXISTS (SELECT 1 FROM account_txns t WHERE t.id = a.id)
