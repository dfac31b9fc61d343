-- uses: fact_matches, fact_team_matches, resolve_matches, agg_team_month
SELECT 'fb_fact_matches' AS dataset, * FROM column_profile(fact_matches)
UNION ALL SELECT 'fb_fact_team_matches', * FROM column_profile(fact_team_matches)
UNION ALL SELECT 'fb_matches_mapped', * FROM column_profile(resolve_matches)
UNION ALL SELECT 'fb_agg_team_month', * FROM column_profile(agg_team_month)
