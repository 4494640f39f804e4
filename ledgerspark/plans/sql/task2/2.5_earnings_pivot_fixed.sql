-- Non-negative transaction totals per account for the years 2011 to 2021, zeros filling gaps.
SELECT id,
       CAST(coalesce(sum(CASE WHEN year(transaction_date) = 2011 THEN amount END), 0) AS DOUBLE) AS `2011`,
       CAST(coalesce(sum(CASE WHEN year(transaction_date) = 2012 THEN amount END), 0) AS DOUBLE) AS `2012`,
       CAST(coalesce(sum(CASE WHEN year(transaction_date) = 2013 THEN amount END), 0) AS DOUBLE) AS `2013`,
       CAST(coalesce(sum(CASE WHEN year(transaction_date) = 2014 THEN amount END), 0) AS DOUBLE) AS `2014`,
       CAST(coalesce(sum(CASE WHEN year(transaction_date) = 2015 THEN amount END), 0) AS DOUBLE) AS `2015`,
       CAST(coalesce(sum(CASE WHEN year(transaction_date) = 2016 THEN amount END), 0) AS DOUBLE) AS `2016`,
       CAST(coalesce(sum(CASE WHEN year(transaction_date) = 2017 THEN amount END), 0) AS DOUBLE) AS `2017`,
       CAST(coalesce(sum(CASE WHEN year(transaction_date) = 2018 THEN amount END), 0) AS DOUBLE) AS `2018`,
       CAST(coalesce(sum(CASE WHEN year(transaction_date) = 2019 THEN amount END), 0) AS DOUBLE) AS `2019`,
       CAST(coalesce(sum(CASE WHEN year(transaction_date) = 2020 THEN amount END), 0) AS DOUBLE) AS `2020`,
       CAST(coalesce(sum(CASE WHEN year(transaction_date) = 2021 THEN amount END), 0) AS DOUBLE) AS `2021`
FROM transactions
WHERE amount >= 0
GROUP BY id
