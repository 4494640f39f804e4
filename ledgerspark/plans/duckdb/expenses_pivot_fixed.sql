-- Expenses per id for 2011 to 2021, as positive numbers.
WITH tx AS (
    SELECT id, account_type, CAST(amount AS DECIMAL(18,2)) AS amount, country,
           CASE WHEN regexp_full_match(trim(transaction_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(trim(transaction_date) AS DATE) END AS transaction_date
    FROM account_txns
)
SELECT id,
       CAST(abs(coalesce(sum(amount) FILTER (WHERE year(transaction_date) = 2011), 0)) AS DOUBLE) AS "2011",
       CAST(abs(coalesce(sum(amount) FILTER (WHERE year(transaction_date) = 2012), 0)) AS DOUBLE) AS "2012",
       CAST(abs(coalesce(sum(amount) FILTER (WHERE year(transaction_date) = 2013), 0)) AS DOUBLE) AS "2013",
       CAST(abs(coalesce(sum(amount) FILTER (WHERE year(transaction_date) = 2014), 0)) AS DOUBLE) AS "2014",
       CAST(abs(coalesce(sum(amount) FILTER (WHERE year(transaction_date) = 2015), 0)) AS DOUBLE) AS "2015",
       CAST(abs(coalesce(sum(amount) FILTER (WHERE year(transaction_date) = 2016), 0)) AS DOUBLE) AS "2016",
       CAST(abs(coalesce(sum(amount) FILTER (WHERE year(transaction_date) = 2017), 0)) AS DOUBLE) AS "2017",
       CAST(abs(coalesce(sum(amount) FILTER (WHERE year(transaction_date) = 2018), 0)) AS DOUBLE) AS "2018",
       CAST(abs(coalesce(sum(amount) FILTER (WHERE year(transaction_date) = 2019), 0)) AS DOUBLE) AS "2019",
       CAST(abs(coalesce(sum(amount) FILTER (WHERE year(transaction_date) = 2020), 0)) AS DOUBLE) AS "2020",
       CAST(abs(coalesce(sum(amount) FILTER (WHERE year(transaction_date) = 2021), 0)) AS DOUBLE) AS "2021"
FROM tx WHERE amount < 0 GROUP BY id
