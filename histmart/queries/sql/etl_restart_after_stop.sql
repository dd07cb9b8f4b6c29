WITH seen AS MATERIALIZED {{landed_sightings}},
attributes AS MATERIALIZED {{history_of_attributes}},
identities AS MATERIALIZED {{history_of_identities}},
versions AS (
    SELECT 'bronze_attributes' AS table_name, identifier, is_current FROM attributes
    UNION ALL SELECT 'bronze_identities', identifier, is_current FROM identities
    UNION ALL SELECT 'silver_attributes', identifier, is_current FROM attributes WHERE is_wanted
    UNION ALL SELECT 'silver_identities', identifier, is_current FROM identities
    UNION ALL SELECT 'gold_identities', identifier, is_current FROM identities WHERE name IS NOT NULL
    UNION ALL SELECT 'gold_facts', identifier, is_current FROM {{facts_of_sightings}}
), table_names AS (
    SELECT unnest(['bronze_attributes', 'bronze_identities', 'silver_attributes', 'silver_identities',
                   'gold_identities', 'gold_facts']) AS table_name
)
SELECT table_name, count(identifier) AS row_count, count(*) FILTER (is_current) AS current_count,
       count(DISTINCT identifier) AS creature_count
FROM table_names LEFT JOIN versions USING (table_name) GROUP BY table_name
UNION ALL
SELECT 'gold_types', count(*), NULL, NULL FROM (SELECT DISTINCT type1, type2 FROM attributes WHERE is_wanted)
UNION ALL
SELECT 'gold_pictures', count(*), NULL, NULL FROM (SELECT DISTINCT picture FROM attributes WHERE is_wanted)
