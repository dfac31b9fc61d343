SELECT year(nullif(day_of(birthday), DATE '1900-01-01'))::INT AS birth_year, count(*) AS player_rows,
       count(*) FILTER (measured) AS measured_rows,
       avg(height) FILTER (measured) AS avg_height, avg(weight) FILTER (measured) AS avg_weight,
       avg(10000 * weight / height / height) FILTER (measured) AS avg_bmi
FROM (SELECT DISTINCT *, height BETWEEN 120 AND 230 AND weight BETWEEN 40 AND 130 AS measured FROM players)
GROUP BY ALL
