-- uses: feed_names, first_clubs
SELECT team_name, if(redirected, 'unknown_alias_target', 'no_alias') AS reason, appearances, first_date, last_date
FROM feed_names JOIN first_clubs USING (team_name)
WHERE club_id IS NULL
