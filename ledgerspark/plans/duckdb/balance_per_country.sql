-- Balances per holder country.
WITH tx AS (
    SELECT id, account_type, CAST(amount AS DECIMAL(18,2)) AS amount, country,
           CASE WHEN regexp_full_match(trim(transaction_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(trim(transaction_date) AS DATE) END AS transaction_date
    FROM account_txns
)
SELECT c.abbreviation, c.country_full_name, count(DISTINCT t.id) AS accounts, CAST(sum(t.amount) AS DOUBLE) AS total_amount
FROM tx t JOIN accounts a ON a.id = t.id JOIN country_abbreviation c ON c.abbreviation = a.country
GROUP BY c.abbreviation, c.country_full_name
