-- uses: document_records
SELECT fetch_id,
       TRY_CAST(regexp_extract(item -> 'teamApiId', '^-?\d+$') AS BIGINT) AS teamApiId,
       TRY_CAST(regexp_extract(item -> 'teamFifaApiId', '^-?\d+$') AS BIGINT) AS teamFifaApiId,
       item ->> 'teamLongName' AS teamLongName,
       item ->> 'teamShortName' AS teamShortName
FROM document_records
WHERE feed = 'teams'
