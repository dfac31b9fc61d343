-- uses: agg_team_month
SELECT place // 25 + 1 AS page, (place % 25 + 1)::INT AS item_no, * EXCLUDE (place)
FROM (
    SELECT *, row_number() OVER (ORDER BY team_name NULLS FIRST, year_val NULLS FIRST, month_val) - 1 AS place
    FROM agg_team_month
)
