WITH entries AS (
    SELECT f.identifier, name, bmi, unnest(list_distinct([type1, type2])) AS type_name
    FROM {{current_facts}} f JOIN dim_type USING (type_id) LEFT JOIN dim_identity USING (identity_id)
    WHERE bmi IS NOT NULL
)
SELECT type_name, (row_number() OVER (PARTITION BY type_name ORDER BY bmi DESC, identifier))::INT AS rank_no,
       identifier, name, bmi
FROM entries QUALIFY rank_no <= 10
