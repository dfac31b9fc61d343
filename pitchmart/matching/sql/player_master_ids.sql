-- uses: duplicate_players
WITH RECURSIVE links(id, other) AS (
    FROM (
        SELECT player_id_a, player_id_b FROM duplicate_players
        UNION ALL SELECT player_id_b, player_id_a FROM duplicate_players
    )
),
reach(player_api_id, id) AS (
    SELECT player_api_id, player_api_id FROM players WHERE player_api_id IS NOT NULL
    UNION SELECT player_api_id, other FROM reach JOIN links USING (id)
)
SELECT player_api_id, min(id) AS master_player_id FROM reach GROUP BY player_api_id
