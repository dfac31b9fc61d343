-- uses: played_sides
SELECT team_name, match_date, points, goals_for,
       sum(points) OVER so_far::BIGINT AS running_points, sum(goals_for) OVER so_far::BIGINT AS running_goals_for
FROM played_sides
WINDOW so_far AS (
    PARTITION BY team_name ORDER BY match_date NULLS FIRST, points, goals_for NULLS FIRST ROWS UNBOUNDED PRECEDING
)
