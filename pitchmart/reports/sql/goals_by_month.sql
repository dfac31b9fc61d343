-- uses: played_sides
SELECT year_val, month_val, sum(goals_for)::BIGINT AS goals_for FROM played_sides GROUP BY ALL
