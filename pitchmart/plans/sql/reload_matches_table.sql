SELECT load_id, status, if(status = 'loaded', row_number() OVER (PARTITION BY status ORDER BY load_id), NULL) AS id,
       * EXCLUDE (load_id, exported_at, status, too_long)
FROM (
    SELECT *,
           greatest(length(season), length(result_label), 0) > 20
               OR greatest(length(home_team), length(away_team), 0) > 150 AS too_long,
           CASE
               WHEN too_long THEN 'too_long'
               WHEN match_api_id IS NULL THEN 'loaded'
               WHEN load_id > min(load_id) OVER (PARTITION BY match_api_id, too_long) THEN 'duplicate_key'
               ELSE 'loaded'
           END AS status
    FROM match_loads
)
