-- uses: agg_team_month
SELECT * FROM agg_team_month
