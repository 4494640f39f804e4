-- Three largest balances per holder country.
WITH tx AS (
    SELECT id, account_type, CAST(amount AS DECIMAL(18,2)) AS amount, country,
           CASE WHEN regexp_full_match(trim(transaction_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(trim(transaction_date) AS DATE) END AS transaction_date
    FROM account_txns
)
, b AS (SELECT id, CAST(sum(amount) AS DOUBLE) AS total_amount FROM tx GROUP BY id),
r AS (SELECT c.country_full_name, CAST(row_number() OVER (PARTITION BY a.country ORDER BY b.total_amount DESC NULLS LAST, a.id) AS INTEGER) AS rank_no,
             a.id, a.first_name, a.last_name, b.total_amount
      FROM b JOIN accounts a ON a.id = b.id JOIN country_abbreviation c ON c.abbreviation = a.country)
SELECT * FROM r WHERE rank_no <= 3
