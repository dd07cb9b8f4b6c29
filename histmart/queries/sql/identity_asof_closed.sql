SELECT identifier, a.valid_from, i.valid_from AS identity_from, name, a.valid_from = i.valid_to AS on_end,
       count(*) OVER (PARTITION BY identifier, a.valid_from) AS match_count
FROM {{attribute_versions}} a JOIN {{identity_versions}} i USING (identifier)
WHERE a.valid_from BETWEEN i.valid_from AND i.valid_to
