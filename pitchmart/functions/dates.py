"""Parse dates, seasons and matchday numbers from free-text feed fields."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, month, regexp_substr, try_to_date, year

SEASON_FIRST_MONTH = 7


def parse_day(text: Column | str) -> Column:
    """Parse a `yyyy[-M[-d]]` date, ignoring padding and a trailing time. Return null if invalid."""
    return try_to_date(text)


def season_start_year(date_column: Column | str) -> Column:
    """Return the start year of the season that contains the date. Seasons start on 1 July."""
    return year(date_column) - (month(date_column) < SEASON_FIRST_MONTH).cast("int")


def year_month_columns(date_column: Column | str) -> list[Column]:
    """Return the `year_val` and `month_val` key columns used by monthly tables."""
    return [year(date_column).alias("year_val"), month(date_column).alias("month_val")]


def round_number(label: Column | str) -> Column:
    """Extract the first integer from a label such as 'Matchday 7'. Return null if it is missing or overflows."""
    return regexp_substr(label, lit("[0-9]+")).try_cast("int")
