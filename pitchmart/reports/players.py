"""Player height and weight reports. Player records have no club key, so they are not joined to other tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    lit,
    percentile_approx,
    regr_intercept,
    regr_slope,
    when,
    year,
)

from pitchmart.functions.players import birth_date, valid_height, valid_weight

PERCENTILES = (5, 25, 50, 75, 95)
QUANTILE_ACCURACY = 10_000


def compute_birth_cohorts(players: DataFrame) -> DataFrame:
    """Count distinct records per birth year, with averages over those that have both a valid height and weight."""
    bmi = valid_weight() / (valid_height() / 100) ** 2
    has_measurements = bmi.isNotNull()
    return (
        players.distinct()
        .groupBy(year(birth_date()).alias("birth_year"))
        .agg(
            count("*").alias("player_rows"),
            count(bmi).alias("measured_rows"),
            avg(when(has_measurements, col("height"))).alias("avg_height"),
            avg(when(has_measurements, col("weight"))).alias("avg_weight"),
            avg(bmi).alias("avg_bmi"),
        )
    )


def compute_quantiles_by_decade(players: DataFrame) -> DataFrame:
    """Compute approximate percentiles of valid heights and weights per birth decade."""
    decade = (floor(year(birth_date()) / 10) * 10).cast("int")
    unpivoted_df = players.select(
        decade.alias("birth_decade"),
        valid_height().alias("height"),
        valid_weight().alias("weight"),
    ).unpivot("birth_decade", ["height", "weight"], "measure", "value")
    quantiles = percentile_approx(
        "value", [percent / 100 for percent in PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        unpivoted_df.dropna(subset="value")
        .groupBy("birth_decade", "measure")
        .agg(
            count("*").alias("n"),
            *(
                quantiles[i].alias(f"p{percent:02d}")
                for i, percent in enumerate(PERCENTILES)
            ),
        )
    )


def impute_weights(players: DataFrame) -> DataFrame:
    """Impute missing or invalid weights by linear regression of weight on height, if a line can be fitted."""
    height, weight = valid_height(), valid_weight()
    # Floating-point error can give identical heights a nonzero variance, so compare min and max instead.
    training_heights = when(weight.isNotNull(), height)
    can_fit = F.min(training_heights) < F.max(training_heights)
    coefficients = (
        when(can_fit, regr_func(weight, height))
        for regr_func in (regr_slope, regr_intercept)
    )
    slope, intercept = players.agg(*coefficients).first()
    predicted_weight = (
        lit(intercept).cast("double") + lit(slope).cast("double") * height
    )
    return players.select(
        "player_api_id",
        "height",
        "weight",
        coalesce(weight, predicted_weight).alias("filled_weight"),
        (weight.isNull() & predicted_weight.isNotNull()).alias("imputed"),
    )
