-- uses: played_sides
SELECT team_name, year_val, month_val, sum(points)::BIGINT AS total_points
FROM played_sides
GROUP BY ROLLUP (team_name, year_val, month_val)
HAVING grouping(year_val) = grouping(month_val) AND count(*) > 0
