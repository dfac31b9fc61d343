-- uses: current_results
SELECT *, no_matches / sum(no_matches) OVER (PARTITION BY competition, ht_result) AS share
FROM (
    SELECT competition, ['Away Win', 'Draw', 'Home Win'][2 + sign(ht_home::BIGINT - ht_away)] AS ht_result,
           result AS ft_result, count(*) AS no_matches
    FROM current_results
    WHERE ht_result IS NOT NULL
    GROUP BY ALL
)
