SELECT id, issue
FROM (
    SELECT entry.id,
           (home_team_id IS NOT NULL AND home.id IS NULL)
               OR (away_team_id IS NOT NULL AND away.id IS NULL) AS unknown_team,
           home_team <> home.team_long_name OR away_team <> away.team_long_name AS name_mismatch,
           result_label <> ['Away Win', 'Draw', 'Home Win'][2 + sign(home_team_goal - away_team_goal)] AS wrong_result,
           entry.id > first_id AS repeated_match
    FROM match_archive entry
    LEFT JOIN (SELECT match_date, home_team_id, away_team_id, min(id) AS first_id FROM match_archive GROUP BY ALL)
        USING (match_date, home_team_id, away_team_id)
    LEFT JOIN teams home ON home.team_api_id = home_team_id
    LEFT JOIN teams away ON away.team_api_id = away_team_id
) UNPIVOT (applies FOR issue IN (COLUMNS(* EXCLUDE (id))))
WHERE applies
GROUP BY ALL
