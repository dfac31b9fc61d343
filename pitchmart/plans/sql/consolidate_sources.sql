-- uses: match_records=latest_match_records, team_records=latest_team_records, alias_records=latest_alias_records, resolve_matches
SELECT * FROM resolve_matches
