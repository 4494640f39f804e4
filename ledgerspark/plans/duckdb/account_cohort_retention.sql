WITH active AS (
    SELECT DISTINCT id, year(try_cast(trim(transaction_date, ' ') AS DATE))::INT AS year
    FROM account_txns
    WHERE id IS NOT NULL AND regexp_full_match(trim(transaction_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_cast(trim(transaction_date, ' ') AS DATE) IS NOT NULL
),
cohorts AS (SELECT id, min(year) AS cohort_year FROM active GROUP BY id),
sizes AS (SELECT cohort_year, count(*) AS accounts FROM cohorts GROUP BY cohort_year),
counts AS (SELECT cohort_year, year, count(*) AS active FROM active JOIN cohorts USING (id) GROUP BY ALL)
SELECT s.cohort_year, y.year::INT AS year, s.accounts, coalesce(c.active, 0) AS active,
       coalesce(c.active, 0) / s.accounts AS retention
FROM sizes s
JOIN (SELECT unnest(range(min(year), max(year) + 1)) AS year FROM active) y ON y.year >= s.cohort_year
LEFT JOIN counts c ON c.cohort_year = s.cohort_year AND c.year = y.year
