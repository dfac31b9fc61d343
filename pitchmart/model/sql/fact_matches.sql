-- uses: flat_matches
SELECT fact.* FROM flat_matches
