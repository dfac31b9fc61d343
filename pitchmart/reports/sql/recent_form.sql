-- uses: result_sides
SELECT record_id, team_name, match_date, count(*) OVER last_five AS form_matches,
       ifnull(sum(earned) OVER last_five, 0)::BIGINT AS form_points,
       ifnull(sum(scored - conceded) OVER last_five, 0)::BIGINT AS form_goal_diff,
       (match_date - max(match_date) OVER last_five)::INT AS rest_days,
       count(*) OVER fortnight AS matches_last_14_days
FROM result_sides
WINDOW last_five AS (PARTITION BY team_name ORDER BY match_date, record_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
       fortnight AS (
           PARTITION BY team_name ORDER BY match_date
           RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
       )
