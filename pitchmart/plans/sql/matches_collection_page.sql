-- uses: publish_matches_collection
SELECT * EXCLUDE (page) FROM publish_matches_collection WHERE page = 3
