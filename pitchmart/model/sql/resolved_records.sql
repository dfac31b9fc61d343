-- uses: flat_matches, normalized_hits
-- Each record and combination of hits, with the resolved columns in the struct `resolved`.
SELECT flat_matches.*, {
    match_date: fact.match_date, match_time: time, round: round, home_team: team1, away_team: team2,
    ht_home: ht[1], ht_away: ht[2], ft_home: ft[1], ft_away: ft[2],
    total_goals: fact.total_goals, result: fact.result, match_state: fact.match_state,
    home_team_api_id: home.club_id, home_team_pg: home.club_name,
    away_team_api_id: away.club_id, away_team_pg: away.club_name
} AS resolved
FROM flat_matches
LEFT JOIN normalized_hits home ON home.team_name = team1
LEFT JOIN normalized_hits away ON away.team_name = team2
