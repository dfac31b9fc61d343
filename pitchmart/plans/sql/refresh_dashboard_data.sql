-- uses: resolve_matches, fact_team_matches, points_by_team, goals_by_month
SELECT dataset, row_count, ifnull(total, 0)::BIGINT AS control_total
FROM (
    SELECT 'matches_report' AS dataset, count(*) AS row_count, sum(total_goals) AS total FROM resolve_matches
    UNION ALL SELECT 'team_matches_report', count(*), sum(points) FROM fact_team_matches
    UNION ALL SELECT 'points_by_team', count(*), sum(total_points) FROM points_by_team
    UNION ALL SELECT 'goals_by_month', count(*), sum(goals_for) FROM goals_by_month
)
