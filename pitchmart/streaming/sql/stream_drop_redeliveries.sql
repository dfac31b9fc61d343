-- uses: flat_matches
SELECT DISTINCT ON (record_id) record_id, competition, received_at, fact.* FROM flat_matches
