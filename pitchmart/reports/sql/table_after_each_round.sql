-- uses: result_sides, dim_round
WITH numbered AS (SELECT * FROM result_sides JOIN dim_round USING (round) WHERE round_no IS NOT NULL)
SELECT competition, season, matchday AS round_no, team_name,
       sum(if(numbered.round_no <= matchday, earned, 0))::BIGINT AS points,
       sum(if(numbered.round_no <= matchday, scored - conceded, 0))::BIGINT AS goal_diff,
       rank() OVER (PARTITION BY competition, season, matchday ORDER BY points DESC, goal_diff DESC)::INT AS rank_pos
FROM numbered
JOIN (SELECT DISTINCT competition, season, round_no AS matchday FROM numbered) USING (competition, season)
GROUP BY competition, season, matchday, team_name
