-- uses: archive_sides
SELECT club AS team_a, opponent AS team_b, count(*) AS meetings,
       count(*) FILTER (scored > conceded) AS wins_a, count(*) FILTER (scored = conceded) AS draws,
       count(*) FILTER (scored < conceded) AS wins_b,
       sum(scored)::BIGINT AS goals_a, sum(conceded)::BIGINT AS goals_b, max(match_date) AS last_meeting
FROM archive_sides
WHERE club < opponent
GROUP BY ALL
