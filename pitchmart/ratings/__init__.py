"""Team ratings, playing style clusters and match forecasts derived from results."""
