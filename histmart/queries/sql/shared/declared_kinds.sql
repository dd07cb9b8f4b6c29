-- The JSON kind of each place in a declared document. `*` stands for any element of a list.
SELECT kind, '/' || unnest(string_split(places, ' ')) AS place FROM (VALUES
    ('integer', 'id base_experience height weight order game_indices/*/game_index moves/*/learned_at'),
    ('integer', 'stats/*/base_stat types/*/slot'),
    ('string', 'name location_area_encounters species/name species/url forms/*/name forms/*/url abilities/*/name'),
    ('string', 'game_indices/*/version/name held_items/*/name moves/*/name past_types/*/name stats/*/name'),
    ('string', 'sprites/front_default sprites/back_default types/*/type/name'),
    ('boolean', 'is_default abilities/*/is_hidden'),
    ('array', 'forms abilities game_indices held_items moves past_types stats types'),
    ('object', 'species sprites forms/* abilities/* game_indices/* held_items/* moves/* past_types/* stats/* types/*'),
    ('object', 'game_indices/*/version types/*/type')
) AS kinds (kind, places)
