SELECT competition, date_text, team1, team2, count(DISTINCT record_id) AS records,
       min(received_at) FILTER (score.ft IS NOT NULL) AS first_result_at,
       CASE
           WHEN first_result_at IS NULL THEN 'scheduled'
           WHEN last(score.ft IS NULL ORDER BY received_at, record_id) THEN 'annulled'
           WHEN count(DISTINCT (score.ft[1], score.ft[2])) FILTER (score.ft IS NOT NULL) > 1 THEN 'corrected'
           ELSE 'played'
       END AS state
FROM match_feed
GROUP BY competition, date_text, team1, team2
