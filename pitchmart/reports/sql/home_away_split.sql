-- uses: played_sides
SELECT venue || '_STATS' AS venue_type, team_name, sum(points)::BIGINT AS total_points,
       sum(COLUMNS('^goals_.*'))::BIGINT AS 'total_\0'
FROM played_sides
GROUP BY ALL
