-- uses: unresolved_team_names, dim_teams
-- Brute force: every unresolved name against every club of about its length.
SELECT team_name, teamApiId AS team_api_id, teamLongName AS team_long_name, edits(spelling, team_name_norm) AS distance
FROM (SELECT team_name, normalized(team_name) AS spelling FROM unresolved_team_names)
JOIN dim_teams ON length(team_name_norm) BETWEEN length(spelling) - 2 AND length(spelling) + 2
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY team_name ORDER BY distance, teamApiId) = 1
