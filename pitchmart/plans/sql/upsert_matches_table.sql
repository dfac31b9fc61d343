-- uses: reload_matches_table
WITH changes AS (
    SELECT * EXCLUDE (load_id, exported_at) FROM match_loads
    WHERE match_api_id IS NOT NULL AND load_id IN (SELECT load_id FROM reload_matches_table WHERE status <> 'too_long')
    QUALIFY row_number() OVER (PARTITION BY match_api_id ORDER BY exported_at DESC, load_id DESC) = 1
),
updated AS (SELECT id, changes.* FROM match_archive JOIN changes USING (match_api_id) EXCEPT FROM match_archive)
SELECT *, 'updated' AS change_kind FROM updated
UNION ALL SELECT *, 'unchanged' FROM match_archive ANTI JOIN updated USING (id)
UNION ALL
SELECT (SELECT ifnull(max(id), 0) FROM match_archive) + row_number() OVER (ORDER BY match_api_id), *, 'inserted'
FROM changes ANTI JOIN match_archive USING (match_api_id)
