-- The attribute feed's stored versions, with all tracked attributes as one comparable text.
SELECT *,
       to_json(struct_pack(
           abilities, base_experience, game_indices, height, held_items, is_default,
           location_area_encounters, moves, sort_order, past_types, sprites, stats, types, weight
       ))::VARCHAR AS state
FROM {{attribute_changes}}
QUALIFY row_number() OVER (PARTITION BY identifier, valid_from ORDER BY change_id DESC) = 1
