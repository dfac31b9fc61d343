-- uses: match_records=latest_match_records, agg_team_month
SELECT * FROM agg_team_month
