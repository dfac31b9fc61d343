"""A football data warehouse on Spark that turns raw feeds into a star schema, reports and published datasets."""

__version__ = "0.1.0"
