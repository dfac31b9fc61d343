-- uses: fact_matches
SELECT round, outcome AS result, count(*) AS no_matches, sum(total_goals)::BIGINT AS total_goals
FROM (SELECT round, unnest([result, 'ALL_RESULTS']) AS outcome, total_goals FROM fact_matches WHERE result IS NOT NULL)
WHERE round IS NOT NULL
GROUP BY outcome, ROLLUP (round)
