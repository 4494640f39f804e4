-- Spellings of first names that coincide in NFC form, trimmed and lower-cased.
WITH per_spelling AS (
    SELECT first_name, count(*) AS accounts, lower(trim(nfc_normalize(first_name))) AS name_key
    FROM accounts WHERE first_name IS NOT NULL GROUP BY first_name
), keyed AS (
    SELECT *, count(*) OVER (PARTITION BY name_key) AS spellings FROM per_spelling
)
SELECT name_key, first_name, accounts, spellings FROM keyed WHERE spellings >= 2
