-- uses: fact_matches
SELECT match_date, round,
       [home_team, away_team][side] AS team_name, [home_team, away_team][3 - side] AS opponent,
       ['HOME', 'AWAY'][side] AS venue,
       [ft_home, ft_away][side] AS goals_for, [ft_home, ft_away][3 - side] AS goals_against,
       ifnull([0, 1, 3][2 + sign(goals_for::BIGINT - goals_against)], 0) AS points,
       ['Loss', 'Draw', 'Win'][2 + sign(goals_for::BIGINT - goals_against)] AS team_result,
       match_state
FROM (SELECT *, unnest([1, 2]) AS side FROM fact_matches)
