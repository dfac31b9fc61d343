WITH checked AS (
    SELECT *, if(height BETWEEN 120 AND 230 AND NOT isnan(height), height, NULL) AS x,
           if(weight BETWEEN 40 AND 130 AND NOT isnan(weight), weight, NULL) AS y
    FROM players
),
line AS (
    SELECT regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM checked
    WHERE y IS NOT NULL
    HAVING count(DISTINCT x) > 1
)
SELECT player_api_id, height, weight, ifnull(y, fitted) AS filled_weight, y IS NULL AND fitted IS NOT NULL AS imputed
FROM (SELECT *, (SELECT intercept FROM line) + (SELECT slope FROM line) * x AS fitted FROM checked)
