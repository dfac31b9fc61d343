-- uses: publish_standings_collection
SELECT * EXCLUDE (page) FROM publish_standings_collection WHERE page = 3
