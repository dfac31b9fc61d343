SELECT (received_at::DATE - back::INT)::TIMESTAMP AS window_start, window_start + INTERVAL 7 DAYS AS window_end,
       count(*) AS deliveries, count(score.ft) AS results,
       count(score.ft) FILTER (received_at::DATE - day_of(date_text) > 1) AS late_results
FROM (SELECT *, unnest(range(7)) AS back FROM match_feed)
GROUP BY 1
