WITH RECURSIVE pointers AS (
    SELECT fold(source_name) AS name, min(fold(canonical_name)) AS target
    FROM team_aliases
    WHERE fold(source_name) <> fold(canonical_name)
    GROUP BY ALL
),
walks(source_key, reached, visited) AS (
    SELECT name, target, [name] FROM pointers
    UNION ALL
    SELECT source_key, target, list_append(visited, name)
    FROM walks JOIN pointers ON name = reached
    WHERE NOT list_contains(visited, name)
)
SELECT source_key, if(looped, NULL, reached) AS final_name, if(looped, NULL, len(visited))::INT AS hops,
       looped AS in_loop
FROM (SELECT *, list_contains(visited, reached) AS looped FROM walks)
QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY source_key)
