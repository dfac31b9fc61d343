-- uses: document_records
SELECT fetch_id,
       TRY_CAST(item ->> 'player_api_id' AS BIGINT) AS player_api_id,
       TRY_CAST(item ->> 'player_fifa_api_id' AS BIGINT) AS player_fifa_api_id,
       item ->> 'player_name' AS player_name,
       item ->> 'birthday' AS birthday,
       TRY_CAST(item ->> 'height' AS DOUBLE) AS height,
       TRY_CAST(item ->> 'weight' AS DOUBLE) AS weight
FROM document_records
WHERE feed = 'players_snake'
