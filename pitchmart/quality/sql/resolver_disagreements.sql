-- uses: feed_names, exact_hits, normalized_hits
WITH by_exact AS (SELECT team_name, teamApiId AS team_api_id FROM exact_hits),
by_normalized AS (SELECT team_name, club_id AS team_api_id FROM normalized_hits)
SELECT team_name, team_api_id, found_by, appearances
FROM (
    SELECT *, 'exact' AS found_by FROM (FROM by_exact EXCEPT FROM by_normalized)
    UNION ALL SELECT *, 'normalized' FROM (FROM by_normalized EXCEPT FROM by_exact)
)
JOIN feed_names USING (team_name)
WHERE team_api_id IS NOT NULL
