-- uses: resolve_matches
SELECT ifnull(home_team_pg, home_team) AS team_name, count(*) AS home_rows, sum(ft_home)::BIGINT AS total_goals_home
FROM resolve_matches
WHERE ft_home IS NOT NULL
GROUP BY ALL
