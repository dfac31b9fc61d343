-- uses: current_results
SELECT ['competition', 'season', 'all'][1 + grouping(season) + grouping(competition)] AS grain, season, competition,
       count(*) AS no_matches,
       avg((result = 'Home Win')::INT) AS home_win_rate, avg((result = 'Draw')::INT) AS draw_rate,
       avg(total_goals) AS avg_goals, avg(ft_home - ft_away) AS avg_home_margin
FROM current_results
GROUP BY ROLLUP (season, competition)
HAVING count(*) > 0
