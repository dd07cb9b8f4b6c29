SELECT f.identifier, m.id, m.name,
       (SELECT arg_max(c.name, c.valid_from) FROM dim_identity c
        WHERE c.identifier = f.identifier AND c.is_current) AS current_name,
       type1, type2, picture, height, weight, sort_order, base_experience, bmi
FROM {{current_facts}} f
LEFT JOIN dim_type USING (type_id) LEFT JOIN dim_picture USING (picture_id) LEFT JOIN dim_identity m USING (identity_id)
