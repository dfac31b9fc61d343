-- uses: match_records=latest_match_records, alias_records=read_aliases_csv, home_goals_by_club
SELECT * FROM home_goals_by_club
