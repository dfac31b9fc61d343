-- uses: dim_teams
WITH RECURSIVE entries AS (
    SELECT fold(source_name) AS name, fold(canonical_name) AS target, normalized(canonical_name) AS stripped
    FROM team_aliases
    WHERE source_name IS NOT NULL AND canonical_name IS NOT NULL
),
sources AS (
    SELECT name, min(target) FILTER (target <> name) AS next_name,
           count(DISTINCT ifnull(whole.team_name_norm, short.team_name_norm)) AS clubs,
           min(ifnull(whole.team_name_norm, short.team_name_norm)) AS club
    FROM entries
    LEFT JOIN dim_teams whole ON whole.team_name_norm = target
    LEFT JOIN dim_teams short ON short.team_name_norm = stripped
    GROUP BY name
),
walks(source_key, reached, visited) AS (
    SELECT name, name, []::VARCHAR[] FROM sources
    UNION ALL
    SELECT source_key, next_name, list_append(visited, name)
    FROM walks JOIN sources ON name = reached
    WHERE clubs = 0 AND next_name IS NOT NULL AND NOT list_contains(visited, name)
)
SELECT source_key,
       CASE WHEN list_contains(visited, reached) THEN 'loop' WHEN clubs > 1 THEN 'ambiguous'
            WHEN clubs = 1 THEN if(len(visited) > 0, 'chained', 'direct') ELSE 'dead_end' END AS status,
       if(clubs = 1, club, NULL) AS club_name
FROM walks LEFT JOIN sources ON name = reached
QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY source_key)
