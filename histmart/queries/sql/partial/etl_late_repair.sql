WITH repaired AS {{repaired_versions}},
stored AS (SELECT * REPLACE (strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to) FROM {{attribute_versions}}),
nested AS {{sightings_per_time}},
openers AS (
    SELECT identifier, valid_from, 'stored' AS origin, is_wanted, fact_bmi, type1, type2, picture FROM stored
    UNION ALL
    SELECT identifier, stamp_time, 'late', is_wanted, fact_bmi, type1, type2, picture FROM {{flattened}}
), versions AS (
    SELECT false AS is_after, * FROM stored
    UNION ALL BY NAME
    SELECT true AS is_after, * FROM stored ANTI JOIN repaired USING (identifier)
    UNION ALL BY NAME
    SELECT true AS is_after, * FROM repaired JOIN openers USING (identifier, valid_from, origin)
), facts AS (
    SELECT is_after, a.identifier, a.valid_from,
           struct_pack(a.valid_to, a.is_current, bmi := fact_bmi, type1, type2, picture,
                       identity_from := i.valid_from) AS fact
    FROM versions a
    JOIN {{identity_versions}} i
      ON i.identifier = a.identifier AND i.valid_from <= a.valid_from AND a.valid_from < i.valid_to
    WHERE is_wanted AND type1 IS NOT NULL AND picture IS NOT NULL AND i.name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY is_after, a.identifier, a.valid_from ORDER BY i.valid_from DESC) = 1
)
SELECT identifier, valid_from,
       CASE WHEN earlier.fact IS NULL THEN 'inserted' WHEN later.fact IS NULL THEN 'deleted'
            WHEN earlier.fact.valid_to IS DISTINCT FROM later.fact.valid_to
              OR earlier.fact.is_current IS DISTINCT FROM later.fact.is_current THEN 'updated'
            ELSE 'kept' END AS change_kind,
       unnest(coalesce(later.fact, earlier.fact))
FROM (FROM facts WHERE NOT is_after) earlier FULL JOIN (FROM facts WHERE is_after) later USING (identifier, valid_from)
