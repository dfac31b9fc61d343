-- uses: fixture_sides
SELECT * FROM fixture_sides WHERE scored >= 0 AND conceded >= 0
