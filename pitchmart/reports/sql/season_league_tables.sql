-- uses: result_sides
SELECT competition, season, team_name, count(*) AS played,
       count(*) FILTER (earned = 3) AS won, count(*) FILTER (earned = 1) AS drawn, count(*) FILTER (earned = 0) AS lost,
       sum(scored)::BIGINT AS goals_for, sum(conceded)::BIGINT AS goals_against, sum(earned)::BIGINT AS points,
       rank() OVER (PARTITION BY competition, season ORDER BY points DESC, goals_for - goals_against DESC)::INT
           AS rank_pos
FROM result_sides
GROUP BY competition, season, team_name
