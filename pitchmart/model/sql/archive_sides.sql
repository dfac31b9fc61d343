SELECT id, match_date,
       [home_team_id, away_team_id][side] AS club, [home_team_id, away_team_id][3 - side] AS opponent,
       [home_team_goal, away_team_goal][side] AS scored, [home_team_goal, away_team_goal][3 - side] AS conceded
FROM (SELECT *, unnest([1, 2]) AS side FROM match_archive)
WHERE club <> opponent AND scored IS NOT NULL AND conceded IS NOT NULL
