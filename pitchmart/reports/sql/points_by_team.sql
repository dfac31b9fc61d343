-- uses: standings
SELECT team_name, total_points FROM standings
