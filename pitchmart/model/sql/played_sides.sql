-- uses: fact_team_matches
SELECT *, year(match_date)::INT AS year_val, month(match_date)::INT AS month_val
FROM fact_team_matches
WHERE match_state = 'played'
