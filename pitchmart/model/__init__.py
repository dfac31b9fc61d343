"""The warehouse model: star schema, name resolution, and the cleaned match datasets used by reports."""
