SELECT team_api_id AS teamApiId, team_fifa_api_id AS teamFifaApiId,
       team_long_name AS teamLongName, team_short_name AS teamShortName
FROM teams
