-- Brute force within each date of birth.
WITH people AS (
    SELECT DISTINCT player_api_id AS id, day_of(birthday) AS born, trim(fold(player_name), ' ') AS name
    FROM players
    WHERE born <> DATE '1900-01-01' AND name IS NOT NULL
)
SELECT a.id AS player_id_a, b.id AS player_id_b, min(edits(a.name, b.name)) AS distance
FROM people a JOIN people b ON a.born = b.born AND a.id < b.id
GROUP BY ALL
HAVING distance <= 2
