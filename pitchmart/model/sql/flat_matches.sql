-- uses: match_records
-- Each record with the fact's columns in the struct `fact`.
SELECT *, {
    round: round, match_date: day_of(date), match_time: time, home_team: team1, away_team: team2,
    ht_home: ht[1], ht_away: ht[2], ft_home: ft[1], ft_away: ft[2],
    total_goals: TRY_CAST(ifnull(list_sum(ft[:2]), 0) AS INT),
    result: if(ft IS NULL, NULL, ['Away Win', 'Draw', 'Home Win'][2 + ifnull(sign(ft[1]::BIGINT - ft[2]), 0)]),
    match_state: if(ft IS NULL, 'scheduled', 'played')
} AS fact
FROM match_records
