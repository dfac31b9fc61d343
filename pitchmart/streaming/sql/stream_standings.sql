-- uses: season_league_tables
SELECT competition, season, team_name, played, points, goals_for - goals_against AS goal_diff, rank_pos
FROM season_league_tables
