-- uses: played_sides
-- The true counts behind the estimates of distinct teams and pairings.
SELECT year_val, month_val, count(*) // 2 AS no_matches, count(DISTINCT team_name) AS teams,
       count(DISTINCT (team_name, opponent)) FILTER (venue = 'HOME') AS pairings
FROM played_sides
WHERE team_name IS NOT NULL AND opponent IS NOT NULL AND match_date IS NOT NULL
GROUP BY ROLLUP (year_val, month_val)
HAVING count(*) > 0
