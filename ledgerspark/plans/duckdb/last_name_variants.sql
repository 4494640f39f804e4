-- Spellings of last names that coincide in NFC form, trimmed and lower-cased.
WITH per_spelling AS (
    SELECT last_name, count(*) AS accounts, lower(trim(nfc_normalize(last_name))) AS name_key
    FROM accounts WHERE last_name IS NOT NULL GROUP BY last_name
), keyed AS (
    SELECT *, count(*) OVER (PARTITION BY name_key) AS spellings FROM per_spelling
)
SELECT name_key, last_name, accounts, spellings FROM keyed WHERE spellings >= 2
