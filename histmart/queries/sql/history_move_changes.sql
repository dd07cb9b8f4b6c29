WITH versions AS (
    SELECT identifier, valid_from, moves, lag(valid_from) OVER own AS previous_from, lead(valid_from) OVER own AS next_from
    FROM {{attribute_versions}} WINDOW own AS (PARTITION BY identifier ORDER BY valid_from)
), levels AS (
    SELECT identifier, valid_from, previous_from, next_from, move.name AS move_name, min(move.learned_at) AS level
    FROM (SELECT * EXCLUDE (moves), unnest(moves) AS move FROM versions)
    WHERE move.name IS NOT NULL GROUP BY ALL
), earlier AS (
    SELECT identifier, next_from AS valid_from, move_name, level AS old_level, true AS had
    FROM levels WHERE next_from IS NOT NULL
), later AS (
    SELECT identifier, valid_from, move_name, level AS new_level, true AS has
    FROM levels WHERE previous_from IS NOT NULL
)
SELECT identifier, valid_from, move_name,
       CASE WHEN had IS NULL THEN 'added' WHEN has IS NULL THEN 'removed'
            WHEN old_level IS DISTINCT FROM new_level THEN 'relevelled' END AS change_kind,
       old_level, new_level
FROM earlier FULL JOIN later USING (identifier, valid_from, move_name)
WHERE change_kind IS NOT NULL
