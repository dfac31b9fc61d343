-- uses: team_records
SELECT DISTINCT *, normalized(teamLongName) AS team_name_norm FROM team_records
