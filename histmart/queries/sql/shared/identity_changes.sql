-- The identity feed's rows that have a key, with the capitalised name.
WITH named AS (SELECT * FROM identity_feed WHERE identifier IS NOT NULL AND valid_from IS NOT NULL)
SELECT * FROM {{capitalised}}
