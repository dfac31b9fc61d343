-- uses: document_records
SELECT fetch_id,
       TRY_CAST(regexp_extract(item -> 'playerApiId', '^-?\d+$') AS BIGINT) AS playerApiId,
       TRY_CAST(regexp_extract(item -> 'playerFifaApiId', '^-?\d+$') AS BIGINT) AS playerFifaApiId,
       item ->> 'playerName' AS playerName,
       item ->> 'birthday' AS birthday,
       TRY_CAST((item -> 'height')::VARCHAR AS DOUBLE) AS height,
       TRY_CAST((item -> 'weight')::VARCHAR AS DOUBLE) AS weight
FROM document_records
WHERE feed = 'players'
