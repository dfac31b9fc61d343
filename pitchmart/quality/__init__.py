"""Data quality checks that surface issues the model would otherwise silently tolerate."""
