SELECT file_path, stamp_time, document IS NOT NULL AS is_document, id, name, height, weight, is_default,
       sort_order, types[1].type.name AS type1, sprites.front_default AS picture
FROM {{landed_lines}} WHERE trim(body, ' ') != ''
