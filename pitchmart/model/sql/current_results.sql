-- uses: current_fixtures
SELECT * FROM current_fixtures WHERE ft_home >= 0 AND ft_away >= 0
