WITH erased AS (SELECT sha256(id::VARCHAR) AS identifier FROM erasure_requests WHERE id IS NOT NULL),
landed AS MATERIALIZED (SELECT *, identifier IN (FROM erased) AS is_erased FROM {{landed_sightings}}),
attributes AS (WITH seen AS (FROM landed) SELECT * FROM {{history_of_attributes}}),
identities AS (WITH seen AS (FROM landed WHERE batch_no <= 2 OR NOT is_erased) SELECT * FROM {{history_of_identities}}),
members AS (
    SELECT identifier, valid_from, valid_to, is_current,
           if(is_erased, 0, id) AS id, if(is_erased, 'Creaturename', capitalised) AS name
    FROM identities WHERE identities.name IS NOT NULL
)
SELECT * REPLACE (strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to) FROM (
    SELECT 'dimension' AS table_name, * FROM members
    UNION ALL
    SELECT 'bronze', identifier, valid_from, valid_to, is_current, id, name FROM identities WHERE NOT is_erased
    UNION ALL
    SELECT 'silver', identifier, valid_from, valid_to, is_current, id, capitalised FROM identities WHERE NOT is_erased
    UNION ALL
    SELECT 'fact', a.identifier, a.valid_from, a.valid_to, a.is_current, m.id, m.name
    FROM attributes a
    JOIN members m ON m.identifier = a.identifier AND m.valid_from <= a.valid_from AND a.valid_from < m.valid_to
    WHERE a.is_wanted AND a.type1 IS NOT NULL AND a.picture IS NOT NULL
)
