"""Entity resolution for club and player names and records."""
