WITH cells(table_name, column_name, cell) AS (
    SELECT 'teams', 'id', id::VARCHAR FROM teams
    UNION ALL SELECT 'match_archive', 'id', id::VARCHAR FROM match_archive
    UNION ALL SELECT 'team_loads', * FROM (SELECT COLUMNS(*)::VARCHAR FROM team_loads)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'match_loads', * FROM (SELECT COLUMNS(*)::VARCHAR FROM match_loads)
        UNPIVOT (cell FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'players', * FROM (SELECT player_name, birthday FROM players)
        UNPIVOT (cell FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'team_aliases', * FROM team_aliases UNPIVOT (cell FOR name IN (COLUMNS(*)))
),
rules(table_name, column_name, rule, longest) AS (
    VALUES ('teams', 'id', 'not_null', NULL), ('teams', 'id', 'unique', NULL),
           ('match_archive', 'id', 'not_null', NULL), ('match_archive', 'id', 'unique', NULL),
           ('team_loads', 'team_api_id', 'not_null', NULL), ('team_loads', 'team_api_id', 'unique', NULL),
           ('team_loads', 'team_long_name', 'max_length', 150), ('team_loads', 'team_short_name', 'max_length', 50),
           ('match_loads', 'match_api_id', 'unique', NULL),
           ('match_loads', 'season', 'max_length', 20), ('match_loads', 'result_label', 'max_length', 20),
           ('match_loads', 'home_team', 'max_length', 150), ('match_loads', 'away_team', 'max_length', 150),
           ('players', 'player_name', 'max_length', 150), ('players', 'birthday', 'max_length', 50),
           ('team_aliases', 'source_name', 'unique', NULL),
           ('team_aliases', 'source_name', 'max_length', 100), ('team_aliases', 'canonical_name', 'max_length', 100)
)
SELECT table_name, column_name, rule,
       CASE rule
           WHEN 'not_null' THEN count(cells.table_name) - count(cell)
           WHEN 'unique' THEN count(cell) - count(DISTINCT cell)
           ELSE count(*) FILTER (length(cell) > longest)
       END AS violations
FROM rules LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, rule
