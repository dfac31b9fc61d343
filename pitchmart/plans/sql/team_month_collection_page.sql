-- uses: publish_team_month_collection
SELECT * EXCLUDE (page) FROM publish_team_month_collection WHERE page = 3
