-- uses: latest_team_records, read_teams_by_path, latest_documents
SELECT team_api_id, bool_or(origin = 'register') AS in_register,
       count(*) FILTER (origin = 'camel') AS camel_records, count(*) FILTER (origin = 'snake') AS snake_records,
       count(DISTINCT (team_fifa_api_id, team_long_name, team_short_name)) AS variants
FROM (
    SELECT 'register' AS origin, * EXCLUDE (id) FROM teams
    UNION ALL SELECT 'camel', * FROM latest_team_records
    UNION ALL SELECT 'snake', * EXCLUDE (fetch_id) FROM read_teams_by_path SEMI JOIN latest_documents USING (fetch_id)
)
WHERE team_api_id IS NOT NULL
GROUP BY team_api_id
