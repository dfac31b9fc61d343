-- uses: flat_matches, normalized_hits
SELECT competition, season, count(*) AS sides,
       count(*) FILTER (club_id IS NULL) AS unresolved_sides,
       count(*) FILTER (hits > 1) AS multiplied_sides,
       count(DISTINCT [team_name]) FILTER (club_id IS NULL) AS unresolved_names,
       count(club_id) / count(*) AS resolved_share
FROM (
    SELECT competition, year(fact.match_date - INTERVAL 6 MONTH)::INT AS season, unnest([team1, team2]) AS team_name
    FROM flat_matches
)
LEFT JOIN (SELECT team_name, count(*) AS hits, min(club_id) AS club_id FROM normalized_hits GROUP BY ALL)
    USING (team_name)
GROUP BY ALL
