-- uses: agg_team_month, flat_matches
WITH increment AS (
    SELECT DISTINCT unnest([team1, team2]) AS team, year(fact.match_date) AS y, month(fact.match_date) AS m, true AS hit
    FROM flat_matches
    WHERE ft IS NOT NULL AND received_at >= TIMESTAMP '2025-10-15 00:00:00'
)
SELECT agg_team_month.*, hit IS NOT NULL AS touched
FROM agg_team_month
LEFT JOIN increment
    ON team IS NOT DISTINCT FROM team_name AND y IS NOT DISTINCT FROM year_val AND m IS NOT DISTINCT FROM month_val
