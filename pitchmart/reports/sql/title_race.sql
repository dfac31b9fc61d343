-- uses: fixture_sides
SELECT *, points + 3 * remaining AS max_points, max(points) OVER league - points AS points_behind,
       max_points >= max(points) OVER league AS can_reach_top
FROM (
    SELECT competition, season, team_name, sum(earned)::BIGINT AS points,
           count(*) FILTER (match_state = 'scheduled') AS remaining
    FROM fixture_sides
    GROUP BY ALL
)
WINDOW league AS (PARTITION BY competition, season)
QUALIFY max(remaining) OVER league > 0
