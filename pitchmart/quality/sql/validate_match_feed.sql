-- uses: flat_matches
SELECT DISTINCT record_id, competition, rule
FROM (
    SELECT record_id, competition,
           ifnull(regexp_full_match(team1, ' *') OR regexp_full_match(team2, ' *'), true) AS missing_team,
           length(team1) > 150 OR length(team2) > 150 AS long_team,
           team1 = team2 AS same_team,
           fact.match_date IS NULL AS bad_date,
           len(ft) <> 2 OR len([goals FOR goals IN ft IF goals >= 0]) <> 2 AS bad_ft,
           len(ht) <> 2 OR len([goals FOR goals IN ht IF goals >= 0]) <> 2 AS bad_ht,
           ht[1] > ft[1] OR ht[2] > ft[2] AS ht_exceeds_ft
    FROM flat_matches
) UNPIVOT (broken FOR rule IN (COLUMNS(* EXCLUDE (record_id, competition))))
WHERE broken
