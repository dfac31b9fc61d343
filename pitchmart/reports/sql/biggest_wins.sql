-- uses: current_results
SELECT competition, season,
       row_number() OVER (
           PARTITION BY competition, season ORDER BY abs(ft_home - ft_away) DESC, total_goals DESC, record_id
       )::INT AS place,
       record_id, match_date, home_team, away_team, ft_home, ft_away, abs(ft_home - ft_away) AS margin
FROM current_results
WHERE result <> 'Draw'
QUALIFY place <= 3
