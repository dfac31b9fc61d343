-- uses: played_sides
SELECT team_name, year_val, month_val, count(*) AS matches_played,
       sum(COLUMNS(['goals_for', 'goals_against', 'points']))::BIGINT
FROM played_sides
GROUP BY ALL
