-- Accounts grouped by name, country and age; rows lacking one stay alone.
WITH totals AS (
    SELECT id, sum(CAST(amount AS DECIMAL(18,2))) AS balance FROM account_txns GROUP BY id
), held AS (
    SELECT row_number() OVER () AS n, a.id, a.age, coalesce(t.balance, 0) AS balance,
           lower(nfc_normalize(trim(a.first_name))) AS f, lower(nfc_normalize(trim(a.last_name))) AS l, lower(nfc_normalize(trim(a.country))) AS c
    FROM accounts a LEFT JOIN totals t ON t.id = a.id
), keyed AS (
    SELECT *, CASE WHEN f <> '' AND l <> '' AND c <> '' AND age IS NOT NULL THEN 0 ELSE n END AS alone FROM held
)
SELECT id, coalesce(min(id) OVER client, id) AS client_id, count(*) OVER client AS client_accounts, CAST(sum(balance) OVER client AS DOUBLE) AS client_balance
FROM keyed WINDOW client AS (PARTITION BY alone, f, l, c, age)
