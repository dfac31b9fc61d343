-- uses: current_fixtures
SELECT *, [home_team, away_team][side] AS team_name,
       [ft_home, ft_away][side]::BIGINT AS scored, [ft_home, ft_away][3 - side] AS conceded,
       ifnull([0, 1, 3][2 + sign(scored - conceded)], 0) AS earned
FROM (SELECT *, unnest([1, 2]) AS side FROM current_fixtures)
