-- Adds the declared fields to the rows of `texts`. A value of the wrong kind is null.
WITH typed AS (
    SELECT *,
        CASE WHEN json_type(document, 'id') LIKE '%BIGINT' THEN try_cast(document ->> 'id' AS BIGINT) END AS id,
        CASE WHEN json_type(document, 'name') = 'VARCHAR' THEN document ->> 'name' END AS name,
        CASE WHEN json_type(document, 'species') = 'OBJECT'
             THEN from_json(document -> 'species', '{"name": "VARCHAR", "url": "VARCHAR"}') END AS species,
        from_json(document -> 'forms', '[{"name": "VARCHAR", "url": "VARCHAR"}]') AS forms,
        from_json(document -> 'abilities', '[{"name": "VARCHAR", "is_hidden": "BOOLEAN"}]') AS abilities,
        CASE WHEN json_type(document, 'base_experience') LIKE '%BIGINT'
             THEN try_cast(document ->> 'base_experience' AS BIGINT) END AS base_experience,
        from_json(document -> 'game_indices',
                  '[{"game_index": "BIGINT", "version": {"name": "VARCHAR"}}]') AS game_indices,
        CASE WHEN json_type(document, 'height') LIKE '%BIGINT'
             THEN try_cast(document ->> 'height' AS BIGINT) END AS height,
        from_json(document -> 'held_items', '[{"name": "VARCHAR"}]') AS held_items,
        CASE WHEN json_type(document, 'is_default') = 'BOOLEAN'
             THEN try_cast(document ->> 'is_default' AS BOOLEAN) END AS is_default,
        CASE WHEN json_type(document, 'location_area_encounters') = 'VARCHAR'
             THEN document ->> 'location_area_encounters' END AS location_area_encounters,
        from_json(document -> 'moves', '[{"name": "VARCHAR", "learned_at": "BIGINT"}]') AS moves,
        CASE WHEN json_type(document, 'order') LIKE '%BIGINT'
             THEN try_cast(document ->> 'order' AS BIGINT) END AS sort_order,
        from_json(document -> 'past_types', '[{"name": "VARCHAR"}]') AS past_types,
        CASE WHEN json_type(document, 'sprites') = 'OBJECT'
             THEN from_json(document -> 'sprites', '{"front_default": "VARCHAR", "back_default": "VARCHAR"}')
             END AS sprites,
        from_json(document -> 'stats', '[{"name": "VARCHAR", "base_stat": "BIGINT"}]') AS stats,
        from_json(document -> 'types', '[{"slot": "BIGINT", "type": {"name": "VARCHAR"}}]') AS types,
        CASE WHEN json_type(document, 'weight') LIKE '%BIGINT'
             THEN try_cast(document ->> 'weight' AS BIGINT) END AS weight
    FROM {{parsed}}
)
SELECT * FROM {{comparable}}
