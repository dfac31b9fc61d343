-- uses: latest_records
SELECT *, year(match_date - INTERVAL 6 MONTH)::INT AS season
FROM latest_records
WHERE home_team <> away_team AND match_date IS NOT NULL
