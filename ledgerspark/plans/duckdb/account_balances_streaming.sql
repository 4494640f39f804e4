-- Balance and latest booking date per id over all accepted landed lines.
WITH l AS (
    SELECT file_name, line_no, line, landed_at,
           regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '') AS text
    FROM txn_csv_lines
), k AS (
    SELECT *, string_split(text, ';') AS f
    FROM l
    WHERE text <> 'id;account_type;amount;country;transaction_date' AND text <> ''
), c AS (
    SELECT *, len(f) AS n,
           nullif(regexp_replace(trim(f[1]), '^"(.*)"$', '\1', 's'), '') AS f_id,
           nullif(regexp_replace(trim(f[2]), '^"(.*)"$', '\1', 's'), '') AS f_type,
           nullif(regexp_replace(trim(f[3]), '^"(.*)"$', '\1', 's'), '') AS f_amount,
           nullif(regexp_replace(trim(f[4]), '^"(.*)"$', '\1', 's'), '') AS f_country,
           nullif(regexp_replace(trim(f[5]), '^"(.*)"$', '\1', 's'), '') AS f_date
    FROM k
), v AS (
    SELECT *,
           CASE WHEN regexp_full_match(f_id, '[+-]?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(f_id, '\.0$', '') AS BIGINT) END AS id_v,
           CASE WHEN regexp_full_match(f_amount, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(f_amount AS DECIMAL(18,2)) END AS amount_v,
           CASE WHEN regexp_full_match(f_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f_date AS DATE) END AS date_v
    FROM c
), parsed AS (
    SELECT *,
           CASE WHEN n <> 5 THEN 'field_count'
                WHEN f_id IS NOT NULL AND id_v IS NULL THEN 'bad_id'
                WHEN f_amount IS NOT NULL AND amount_v IS NULL THEN 'bad_amount'
                WHEN f_date IS NOT NULL AND date_v IS NULL THEN 'bad_date'
           END AS reason
    FROM v
)
SELECT id_v AS id, max(date_v) AS latest_date, CAST(sum(amount_v) AS DOUBLE) AS balance
FROM parsed WHERE reason IS NULL GROUP BY id_v
