-- uses: document_matches
WITH counted AS (
    SELECT fetch_id AS counted_in,
           {round: round, date: date, team1: team1, team2: team2, ft_home: ft[1], ft_away: ft[2]} AS item,
           count(*) AS copies
    FROM document_matches
    GROUP BY ALL
),
steps AS (
    SELECT fetch_id, lag(fetch_id) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS previous_fetch_id
    FROM feed_documents
    WHERE fetch_id IN (SELECT counted_in FROM counted)
    QUALIFY previous_fetch_id IS NOT NULL
)
SELECT fetch_id, previous_fetch_id, unnest(item), ifnull(later.copies, 0) - ifnull(earlier.copies, 0) AS delta
FROM (FROM steps JOIN counted ON counted_in = fetch_id) later
FULL JOIN (FROM steps JOIN counted ON counted_in = previous_fetch_id) earlier USING (fetch_id, previous_fetch_id, item)
WHERE delta <> 0
