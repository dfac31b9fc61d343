-- uses: current_results, first_clubs
SELECT * EXCLUDE (received_at)
FROM (
    SELECT match_date, home.club_id AS home_team_id, away.club_id AS away_team_id, ft_home AS home_goals,
           ft_away AS away_goals, 'feed' AS origin, record_id AS origin_id, received_at
    FROM current_results
    JOIN first_clubs home ON home.team_name = home_team
    JOIN first_clubs away ON away.team_name = away_team
    UNION ALL
    SELECT match_date::DATE, home_team_id, away_team_id, home_team_goal, away_team_goal,
           'archive', id, TIMESTAMP '-infinity'
    FROM match_archive
)
WHERE COLUMNS(*) IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY match_date, home_team_id, away_team_id ORDER BY received_at DESC, origin_id DESC
) = 1
