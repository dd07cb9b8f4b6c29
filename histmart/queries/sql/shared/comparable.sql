-- Adds the identifier, and each side's fields as one comparable text, to the rows of `typed`.
SELECT *,
       sha256(id::VARCHAR) AS identifier,
       to_json(struct_pack(
           abilities, base_experience, game_indices, height, held_items, is_default,
           location_area_encounters, moves, sort_order, past_types, sprites, stats, types, weight
       ))::VARCHAR AS attribute_state,
       to_json(struct_pack(id, name, species, forms))::VARCHAR AS identity_state
FROM typed
