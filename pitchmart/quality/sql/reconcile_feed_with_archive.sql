-- uses: current_results
SELECT match_date, normalized(home_team) AS home_key, normalized(away_team) AS away_key,
       count(*) FILTER (origin = 'feed') AS feed_rows, count(*) FILTER (origin = 'archive') AS archive_rows,
       CASE
           WHEN count(DISTINCT origin) = 1 THEN min(origin) || '_only'
           WHEN count(DISTINCT (ft_home, ft_away)) = 1 THEN 'agree'
           ELSE 'conflict'
       END AS status
FROM (
    SELECT 'feed' AS origin, match_date, home_team, away_team, ft_home, ft_away FROM current_results
    UNION ALL SELECT 'archive', match_date::DATE, home_team, away_team, home_team_goal, away_team_goal
    FROM match_archive
)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY 1, 2, 3
