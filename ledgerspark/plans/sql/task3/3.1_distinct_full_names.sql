-- Distinct 'first last' strings of holders aged :low to :high.
SELECT DISTINCT concat(first_name, ' ', last_name) AS first_last_concat
FROM accounts
WHERE age BETWEEN :low AND :high
