-- uses: match_records=latest_match_records, publish_standings_collection
SELECT * FROM publish_standings_collection
