SELECT record_id, competition, received_at, round_label AS round, date_text AS date, time_text AS time,
       team1, team2, score.ht AS ht, score.ft AS ft
FROM match_feed
