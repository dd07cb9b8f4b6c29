WITH compared AS (
    SELECT identifier, valid_from,
           v.is_wanted AND v.type1 IS NOT NULL AND v.picture IS NOT NULL AS needs_fact,
           concat_ws(',',
               CASE WHEN v.base_experience IS DISTINCT FROM f.base_experience THEN 'base_experience' END,
               CASE WHEN v.height IS DISTINCT FROM f.height THEN 'height' END,
               CASE WHEN v.is_current IS DISTINCT FROM f.is_current THEN 'is_current' END,
               CASE WHEN v.sort_order IS DISTINCT FROM f.sort_order THEN 'sort_order' END,
               CASE WHEN v.valid_to IS DISTINCT FROM f.valid_to THEN 'valid_to' END,
               CASE WHEN v.weight IS DISTINCT FROM f.weight THEN 'weight' END) AS differences,
           CASE WHEN v.change_id IS NULL THEN 'no_source'
                WHEN f.type_id IS NULL AND needs_fact THEN 'missing'
                WHEN f.type_id IS NOT NULL AND NOT needs_fact THEN 'unwanted'
                WHEN f.type_id IS NOT NULL AND differences != '' THEN 'stale' END AS finding
    FROM {{attribute_versions}} v FULL JOIN fact_creature f USING (identifier, valid_from)
)
SELECT identifier, valid_from, finding, CASE WHEN finding = 'stale' THEN differences END AS differing
FROM compared WHERE finding IS NOT NULL
