WITH members AS {{loaded_identities}},
loaded AS (
    SELECT v.identifier, v.valid_from, v.valid_to, v.is_current,
           try_cast(height AS INT) AS height, try_cast(weight AS INT) AS weight,
           try_cast(sort_order AS INT) AS sort_order, try_cast(base_experience AS INT) AS base_experience,
           fact_bmi AS bmi, type1, type2, picture, m.name, m.valid_from AS identity_from
    FROM {{silver_versions}} v
    JOIN members m ON m.identifier = v.identifier AND m.valid_from <= v.valid_from AND v.valid_from < m.valid_to
    WHERE type1 IS NOT NULL AND picture IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY v.identifier, v.valid_from ORDER BY m.valid_from DESC) = 1
), kept AS (
    SELECT f.identifier, f.valid_from, f.valid_to, f.is_current, height, weight, sort_order, base_experience,
           bmi, type1, type2, picture, m.name, m.valid_from AS identity_from
    FROM (SELECT * FROM fact_creature ANTI JOIN loaded USING (identifier, valid_from)) f
    LEFT JOIN dim_type USING (type_id) LEFT JOIN dim_picture USING (picture_id)
    LEFT JOIN members m ON m.stored_id = f.identity_id
)
SELECT * REPLACE (strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to)
FROM (SELECT * FROM loaded UNION ALL SELECT * FROM kept)
