-- Balance and latest booking date per account id.
SELECT id,
       max(transaction_date) AS latest_date,
       CAST(round(sum(amount), 2) AS DOUBLE) AS balance
FROM transactions
GROUP BY id
