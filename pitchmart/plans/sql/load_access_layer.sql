-- uses: read_teams_by_path, read_players_by_path, read_aliases_csv, latest_documents
WITH latest_teams AS (SELECT * EXCLUDE (fetch_id) FROM read_teams_by_path SEMI JOIN latest_documents USING (fetch_id)),
latest_players AS (SELECT * EXCLUDE (fetch_id) FROM read_players_by_path SEMI JOIN latest_documents USING (fetch_id))
SELECT 'teams' AS table_name, * FROM column_profile(latest_teams)
UNION ALL SELECT 'players', * FROM column_profile(latest_players)
UNION ALL SELECT 'aliases', * FROM column_profile(read_aliases_csv)
