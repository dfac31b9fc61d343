-- uses: fact_matches
SELECT team_name, count(*) AS appearances, min(match_date) AS first_date, max(match_date) AS last_date
FROM (SELECT unnest([home_team, away_team]) AS team_name, match_date FROM fact_matches)
WHERE team_name IS NOT NULL
GROUP BY ALL
