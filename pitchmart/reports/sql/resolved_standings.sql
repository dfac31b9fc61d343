-- uses: result_sides, first_clubs
SELECT *, rank() OVER (ORDER BY total_points DESC, goal_diff DESC)::INT AS rank_pos
FROM (
    SELECT club_id AS team_api_id, ifnull(club_name, team_name) AS team_name, count(*) AS played,
           sum(earned)::BIGINT AS total_points, sum(scored - conceded)::BIGINT AS goal_diff
    FROM result_sides JOIN first_clubs USING (team_name)
    GROUP BY 1, 2
)
