WITH listed AS (SELECT fold(source_name) AS source_key, fold(canonical_name) AS target FROM team_aliases)
SELECT source_key, any_value(entries) AS alias_rows, count(DISTINCT target) AS targets, count(DISTINCT id) AS clubs,
       count(DISTINCT target) FILTER (id IS NULL) AS dead_targets,
       count(*) FILTER (target <> source_key AND is_source) > 0 AS chained
FROM (
    SELECT *, count(*) OVER (PARTITION BY source_key) AS entries, target IN (SELECT source_key FROM listed) AS is_source
    FROM listed
)
LEFT JOIN teams ON normalized(team_long_name) = target
WHERE source_key IS NOT NULL
GROUP BY source_key
