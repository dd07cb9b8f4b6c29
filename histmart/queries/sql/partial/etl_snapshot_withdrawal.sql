WITH landed AS MATERIALIZED {{landed_sightings}},
earlier AS (WITH seen AS (FROM landed) SELECT * FROM {{described_facts}}),
later AS (WITH seen AS (FROM landed WHERE stamp_time::DATE != '2024-07-11') SELECT * FROM {{described_facts}})
SELECT identifier, valid_from,
       CASE WHEN earlier.fact IS NULL THEN 'inserted' WHEN later.fact IS NULL THEN 'deleted'
            WHEN earlier.fact IS DISTINCT FROM later.fact THEN 'updated' ELSE 'kept' END AS change_kind,
       unnest(coalesce(later.fact, earlier.fact))
FROM earlier FULL JOIN later USING (identifier, valid_from)
