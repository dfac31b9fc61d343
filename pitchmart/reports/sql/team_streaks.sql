-- uses: archive_sides
-- A club's history is spelt as a word such as WWDLW, and runs are found in the text.
SELECT club AS team_api_id,
       list_max([length(run) FOR run IN regexp_split_to_array(history, '[DL]')]) AS longest_wins,
       list_max([length(run) FOR run IN regexp_split_to_array(history, 'L')]) AS longest_unbeaten,
       list_max([length(run) FOR run IN regexp_split_to_array(history, '[WD]')]) AS longest_losses,
       MAP {'W': 'Win', 'D': 'Draw', 'L': 'Loss'}[history[-1]] AS current_result,
       length(history) - length(rtrim(history, history[-1])) AS current_length
FROM (
    SELECT club, string_agg(['L', 'D', 'W'][2 + sign(scored - conceded)], '' ORDER BY match_date, id) AS history
    FROM archive_sides
    WHERE match_date IS NOT NULL
    GROUP BY club
)
