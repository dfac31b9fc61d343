-- uses: document_records
WITH expected(feed, keys) AS (
    VALUES ('matches', ['round', 'date', 'time', 'team1', 'team2', 'score']),
           ('teams', ['teamApiId', 'teamFifaApiId', 'teamLongName', 'teamShortName']),
           ('players', ['playerApiId', 'playerFifaApiId', 'playerName', 'birthday', 'height', 'weight']),
           ('aliases', ['sourceName', 'canonicalName']),
           ('teams_snake', ['team_api_id', 'team_fifa_api_id', 'team_long_name', 'team_short_name']),
           ('players_snake', ['player_api_id', 'player_fifa_api_id', 'player_name', 'birthday', 'height', 'weight'])
),
items AS (
    SELECT fetch_id, if(json_type(item) = 'OBJECT', json_keys(item), NULL) AS found, ifnull(keys, []) AS wanted
    FROM document_records LEFT JOIN expected USING (feed)
),
states AS (
    SELECT fetch_id, feed,
           CASE
               WHEN ifnull(regexp_full_match(body, '\s*'), true) THEN 'empty'
               WHEN NOT json_valid(body) THEN 'broken'
               WHEN json_type(body) IN ('ARRAY', 'OBJECT') THEN lower(json_type(body))
               ELSE 'broken'
           END AS status
    FROM feed_documents
)
SELECT fetch_id, feed, status, count(wanted) AS records,
       count(*) FILTER (NOT list_has_all(found, wanted)) AS with_absent_keys,
       count(*) FILTER (NOT list_has_all(wanted, found)) AS with_extra_keys
FROM states LEFT JOIN items USING (fetch_id)
GROUP BY ALL
