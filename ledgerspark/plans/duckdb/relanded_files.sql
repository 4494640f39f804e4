-- Files repeating an earlier-landed file line for line.
WITH f AS (
    SELECT file_name, min(landed_at) AS landed_at, count(*) AS lines,
           string_agg(CAST(line_no AS VARCHAR) || ':' || line, chr(10) ORDER BY line_no) AS content
    FROM txn_csv_lines GROUP BY file_name
)
SELECT a.file_name,
       (SELECT b.file_name FROM f b WHERE b.content = a.content AND b.landed_at < a.landed_at
        ORDER BY b.landed_at, b.file_name LIMIT 1) AS original_file_name,
       a.lines
FROM f a
WHERE EXISTS (SELECT 1 FROM f b WHERE b.content = a.content AND b.landed_at < a.landed_at)
