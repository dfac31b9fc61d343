-- uses: round_result_cube, points_grouping_sets, points_pivot, home_away_split, standings, running_totals, home_goal_stats
SELECT report, row_count, ifnull(total, 0)::BIGINT AS control_total
FROM (
    SELECT 'round_result_cube' AS report, count(*) AS row_count, sum(total_goals) AS total FROM round_result_cube
    UNION ALL SELECT 'points_grouping_sets', count(*), sum(total_points) FROM points_grouping_sets
    UNION ALL SELECT 'points_pivot', count(*), sum(month_8) FROM points_pivot
    UNION ALL SELECT 'home_away_split', count(*), sum(total_goals_for) FROM home_away_split
    UNION ALL SELECT 'standings', count(*), sum(rank_pos) FROM standings
    UNION ALL SELECT 'running_totals', count(*), sum(running_points) FROM running_totals
    UNION ALL SELECT 'home_goal_stats', count(*), sum(max_goals) FROM home_goal_stats
)
