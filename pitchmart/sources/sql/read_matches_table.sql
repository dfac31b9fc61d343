SELECT * FROM match_archive
