-- uses: fact_matches
SELECT strftime(match_date, '%Y-%m') AS year_month, TRY_CAST(regexp_extract(round, '\d+') AS INT) AS round_no,
       count(*) AS fixtures, count(result) AS played, sum(total_goals)::BIGINT AS total_goals
FROM fact_matches
WHERE match_date IS NOT NULL AND round IS NOT NULL
GROUP BY ALL
