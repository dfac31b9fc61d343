-- uses: read_players_feed, read_players_by_path, latest_documents
SELECT player_api_id,
       count(*) FILTER (origin = 'camel') AS camel_records, count(*) FILTER (origin = 'snake') AS snake_records,
       count(DISTINCT (player_fifa_api_id, player_name, birthday, height, weight)) AS variants
FROM (SELECT 'snake' AS origin, * FROM read_players_by_path UNION ALL SELECT 'camel', * FROM read_players_feed)
SEMI JOIN latest_documents USING (fetch_id)
WHERE player_api_id IS NOT NULL
GROUP BY player_api_id
