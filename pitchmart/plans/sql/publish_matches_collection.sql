-- uses: resolve_matches
SELECT place // 25 + 1 AS page, (place % 25 + 1)::INT AS item_no, * EXCLUDE (place)
FROM (
    SELECT *, row_number() OVER (
        ORDER BY match_date NULLS FIRST, home_team NULLS FIRST, away_team NULLS FIRST, match_time NULLS FIRST,
                 round NULLS FIRST, ht_home NULLS FIRST, ht_away NULLS FIRST, ft_home NULLS FIRST, ft_away NULLS FIRST,
                 total_goals, result NULLS FIRST, match_state, home_team_api_id NULLS FIRST, home_team_pg NULLS FIRST,
                 away_team_api_id NULLS FIRST, away_team_pg NULLS FIRST
    ) - 1 AS place
    FROM resolve_matches
)
