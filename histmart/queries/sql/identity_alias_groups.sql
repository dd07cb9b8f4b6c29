WITH RECURSIVE versions AS {{identity_versions}},
holders AS MATERIALIZED (
    SELECT DISTINCT identifier, lower(trim(name, ' ')) AS alias_name FROM versions
    WHERE alias_name NOT IN ('', 'creaturename')
), reachable (identifier, other) AS (
    SELECT identifier, identifier FROM versions
    UNION
    SELECT r.identifier, b.identifier
    FROM reachable r JOIN holders a ON a.identifier = r.other JOIN holders b USING (alias_name)
)
SELECT identifier, min(other) AS group_key, count(*) AS group_size FROM reachable GROUP BY identifier
