-- uses: flat_matches
SELECT record_id, competition, received_at, fact.*
FROM flat_matches
QUALIFY row_number() OVER (PARTITION BY competition, date, team1, team2 ORDER BY received_at DESC, record_id DESC) = 1
