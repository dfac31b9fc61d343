-- uses: feed_names, alias_records, team_records
SELECT team_name, canonical_name, team_records.*
FROM feed_names
LEFT JOIN alias_records ON fold(source_name) = fold(team_name)
LEFT JOIN team_records ON fold(teamLongName) = ifnull(fold(canonical_name), fold(team_name))
