SELECT identifier, valid_from, strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS valid_to, is_current,
       base_experience, sort_order, weight, height, bmi, type1, type2, picture, games
FROM {{silver_versions}}
