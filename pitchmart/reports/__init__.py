"""Star schema, season, club and player reports."""
