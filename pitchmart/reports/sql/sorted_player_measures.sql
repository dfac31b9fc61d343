-- The sorted values behind the estimated percentiles.
SELECT (year(nullif(day_of(birthday), DATE '1900-01-01')) // 10 * 10)::INT AS birth_decade, measure,
       list(amount ORDER BY amount) AS amounts
FROM (SELECT birthday, unnest(['height', 'weight']) AS measure, unnest([height, weight]) AS amount FROM players)
WHERE if(measure = 'height', amount BETWEEN 120 AND 230, amount BETWEEN 40 AND 130)
GROUP BY ALL
