-- The attribute feed's rows that have a key, with the values that silver derives.
WITH nested AS (SELECT * FROM attribute_feed WHERE identifier IS NOT NULL AND valid_from IS NOT NULL)
SELECT * FROM {{flattened}}
