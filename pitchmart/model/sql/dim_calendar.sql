-- uses: fact_matches
SELECT match_date AS day_val, year(day_val)::INT AS year_val, month(day_val)::INT AS month_val,
       strftime(day_val, '%Y-%m') AS year_month
FROM (SELECT DISTINCT match_date FROM fact_matches)
