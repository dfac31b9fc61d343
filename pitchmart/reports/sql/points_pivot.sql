-- uses: played_sides
SELECT team_name,
       sum(points) FILTER (month_val = 8)::BIGINT AS month_8,
       sum(points) FILTER (month_val = 9)::BIGINT AS month_9,
       sum(points) FILTER (month_val = 10)::BIGINT AS month_10,
       sum(points) FILTER (month_val = 11)::BIGINT AS month_11,
       sum(points) FILTER (month_val = 12)::BIGINT AS month_12
FROM played_sides
WHERE year_val = 2025
GROUP BY ALL
