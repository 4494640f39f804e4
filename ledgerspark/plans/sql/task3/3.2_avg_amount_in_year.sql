-- Mean signed amount per account within booking year :year, rounded half away from zero to cents.
SELECT id,
       CAST(CASE WHEN count(amount) > 0
                 THEN signum(sum(CAST(amount * 100 AS BIGINT)))
                      * ((2 * abs(sum(CAST(amount * 100 AS BIGINT))) + count(amount)) div (2 * count(amount))) / 100
            END AS DOUBLE) AS avg_amount
FROM transactions
WHERE transaction_date >= make_date(:year, 1, 1)
  AND transaction_date < make_date(:year + 1, 1, 1)
GROUP BY id
