-- uses: document_records
SELECT fetch_id, item ->> 'round' AS round, item ->> 'date' AS date, item ->> 'time' AS time,
       item ->> 'team1' AS team1, item ->> 'team2' AS team2,
       TRY_CAST(if(regexp_full_match(item -> '$.score.ht', '\[(-?\d+,?|null,?)*\]'),
                   item -> '$.score.ht', NULL) AS INT[]) AS ht,
       TRY_CAST(if(regexp_full_match(item -> '$.score.ft', '\[(-?\d+,?|null,?)*\]'),
                   item -> '$.score.ft', NULL) AS INT[]) AS ft
FROM document_records
WHERE feed = 'matches'
