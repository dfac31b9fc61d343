-- uses: reload_teams_table
WITH changes AS (
    SELECT * EXCLUDE (load_id, exported_at) FROM team_loads
    WHERE load_id IN (SELECT load_id FROM reload_teams_table WHERE status IN ('loaded', 'duplicate_key'))
    QUALIFY row_number() OVER (PARTITION BY team_api_id ORDER BY exported_at DESC, load_id DESC) = 1
),
updated AS (SELECT id, changes.* FROM teams JOIN changes USING (team_api_id) EXCEPT FROM teams)
SELECT *, 'updated' AS change_kind FROM updated
UNION ALL SELECT *, 'unchanged' FROM teams ANTI JOIN updated USING (id)
UNION ALL SELECT (SELECT ifnull(max(id), 0) FROM teams) + row_number() OVER (ORDER BY team_api_id), *, 'inserted'
FROM changes ANTI JOIN teams USING (team_api_id)
