-- uses: feed_names, alias_records, dim_teams
SELECT team_name, canonical_name, teamApiId AS club_id, teamLongName AS club_name
FROM feed_names
LEFT JOIN alias_records ON fold(source_name) = fold(team_name)
LEFT JOIN dim_teams ON team_name_norm = ifnull(fold(canonical_name), normalized(team_name))
