-- Distinct non-NULL ids per exact account type.
SELECT account_type, count(DISTINCT id) AS cnt FROM account_txns GROUP BY account_type
