"""Club name normalization for matching."""

from pyspark.sql import Column
from pyspark.sql.functions import col, endswith, left, length, lit, upper, when

CLUB_SUFFIX = " FC"


def has_suffix(name: Column | str) -> Column:
    """Check whether a name ends in ' FC' (case-sensitive)."""
    return endswith(name, lit(CLUB_SUFFIX))


def strip_suffix(name: Column | str) -> Column:
    """Remove one trailing ' FC' from a name, if present."""
    name = col(name) if isinstance(name, str) else name
    return when(
        has_suffix(name), left(name, length(name) - len(CLUB_SUFFIX))
    ).otherwise(name)


def normalize(name: Column | str) -> Column:
    """Strip a trailing ' FC' and uppercase a club name for matching. Whitespace and accents are preserved."""
    return upper(strip_suffix(name))
