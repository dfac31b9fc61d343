-- uses: normalized_hits
SELECT team_name, min(club_id) AS club_id, arg_min(club_name, club_id) AS club_name,
       count(canonical_name) > 0 AS redirected
FROM normalized_hits
GROUP BY team_name
