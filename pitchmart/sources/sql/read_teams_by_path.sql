-- uses: document_records
SELECT fetch_id,
       TRY_CAST(item ->> 'team_api_id' AS BIGINT) AS team_api_id,
       TRY_CAST(item ->> 'team_fifa_api_id' AS BIGINT) AS team_fifa_api_id,
       item ->> 'team_long_name' AS team_long_name,
       item ->> 'team_short_name' AS team_short_name
FROM document_records
WHERE feed = 'teams_snake'
