SELECT load_id, status, if(status = 'loaded', row_number() OVER (PARTITION BY status ORDER BY load_id), NULL) AS id,
       * EXCLUDE (load_id, exported_at, status, too_long)
FROM (
    SELECT *, ifnull(length(team_long_name) > 150 OR length(team_short_name) > 50, false) AS too_long,
           CASE
               WHEN team_api_id IS NULL THEN 'missing_key'
               WHEN too_long THEN 'too_long'
               WHEN load_id > min(load_id) OVER (PARTITION BY team_api_id, too_long) THEN 'duplicate_key'
               ELSE 'loaded'
           END AS status
    FROM team_loads
)
