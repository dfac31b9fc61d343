-- uses: home_goals_by_club
-- Exact quartiles, which the estimate equals for tables of this size.
SELECT round(avg(goals)::DECIMAL(30, 9), 2)::DOUBLE AS avg_goals, quantile_disc(goals, 0.5) AS median_goals,
       min(goals) AS min_goals, max(goals) AS max_goals,
       quantile_disc(goals, 0.25) AS p25, median_goals AS p50, quantile_disc(goals, 0.75) AS p75,
       round(stddev_samp(goals)::DECIMAL(30, 9), 2)::DOUBLE AS stddev_goals,
       round(var_samp(goals)::DECIMAL(30, 9), 2)::DOUBLE AS variance_goals
FROM (SELECT total_goals_home AS goals FROM home_goals_by_club)
