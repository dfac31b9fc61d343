WITH exports AS (
    SELECT team_api_id, exported_at, arg_max_null(team_long_name, load_id) AS team_long_name
    FROM team_loads
    WHERE team_api_id IS NOT NULL
    GROUP BY ALL
),
starts AS (
    SELECT * FROM exports
    QUALIFY [team_long_name] IS DISTINCT FROM lag([team_long_name]) OVER (PARTITION BY team_api_id ORDER BY exported_at)
)
SELECT team_api_id, row_number() OVER in_turn::INT AS version_no, team_long_name, exported_at AS valid_from,
       lead(exported_at) OVER in_turn AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW in_turn AS (PARTITION BY team_api_id ORDER BY exported_at)
