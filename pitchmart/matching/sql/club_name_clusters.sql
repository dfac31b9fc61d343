WITH RECURSIVE mentions(club, name) AS (
    SELECT DISTINCT * FROM (
        SELECT team_api_id, fold(team_long_name) FROM teams
        UNION ALL SELECT home_team_id, fold(home_team) FROM match_archive
        UNION ALL SELECT away_team_id, fold(away_team) FROM match_archive
        UNION ALL SELECT NULL, unnest([fold(source_name), fold(canonical_name)]) FROM team_aliases
    )
),
links(name, other) AS (
    FROM (
        SELECT a.name, b.name FROM mentions a JOIN mentions b USING (club)
        UNION ALL SELECT fold(source_name), fold(canonical_name) FROM team_aliases
        UNION ALL SELECT fold(canonical_name), fold(source_name) FROM team_aliases
    )
),
reach(name_key, name) AS (
    SELECT name, name FROM mentions WHERE name IS NOT NULL
    UNION SELECT name_key, other FROM reach JOIN links USING (name) WHERE other IS NOT NULL
)
SELECT name_key, min(name) AS cluster_name, count(DISTINCT name) AS cluster_size FROM reach GROUP BY name_key
