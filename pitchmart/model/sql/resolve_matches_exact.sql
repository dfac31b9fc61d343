-- uses: match_records, exact_hits
WITH hits(name, canonical_name, team_api_id, team_fifa_api_id, team_long_name, team_short_name) AS (FROM exact_hits)
SELECT round, date, time, team1, team2, to_json(ht)::VARCHAR AS ht_score, to_json(ft)::VARCHAR AS ft_score,
       home.canonical_name AS home_canonical_name, away.canonical_name AS away_canonical_name,
       COLUMNS(home.* EXCLUDE (name, canonical_name)) AS 'home_\0',
       COLUMNS(away.* EXCLUDE (name, canonical_name)) AS 'away_\0'
FROM match_records
LEFT JOIN hits home ON home.name = team1
LEFT JOIN hits away ON away.name = team2
