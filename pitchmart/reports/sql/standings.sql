-- uses: played_sides
SELECT *, rank() OVER best_first::INT AS rank_pos, dense_rank() OVER best_first::INT AS dense_rank_pos,
       row_number() OVER (ORDER BY total_points DESC, goal_diff DESC NULLS LAST, team_name NULLS FIRST)::INT
           AS row_num_pos
FROM (
    SELECT team_name, sum(points)::BIGINT AS total_points, (sum(goals_for) - sum(goals_against))::BIGINT AS goal_diff
    FROM played_sides
    GROUP BY ALL
)
WINDOW best_first AS (ORDER BY total_points DESC, goal_diff DESC NULLS LAST)
