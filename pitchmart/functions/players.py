"""Validation rules for player birth date, height and weight."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, nullif, when

from pitchmart.functions.dates import parse_day

PLACEHOLDER_BIRTH_DATE = date(1900, 1, 1)
HEIGHT_RANGE_CM = (120, 230)
WEIGHT_RANGE_KG = (40, 130)


def birth_date() -> Column:
    """Parse `birthday` as a date. Return null if it is invalid or the placeholder for an unknown birth date."""
    return nullif(parse_day("birthday"), lit(PLACEHOLDER_BIRTH_DATE))


def valid_height() -> Column:
    """Return `height` if it is within the plausible range in centimetres, otherwise null."""
    return when(col("height").between(*HEIGHT_RANGE_CM), col("height"))


def valid_weight() -> Column:
    """Return `weight` if it is within the plausible range in kilograms, otherwise null."""
    return when(col("weight").between(*WEIGHT_RANGE_KG), col("weight"))
