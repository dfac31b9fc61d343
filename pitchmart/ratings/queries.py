"""Entry points that rate teams and forecast matches from the landed tables."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pitchmart.functions.dates import parse_day
from pitchmart.functions.scores import match_result
from pitchmart.model.archive import read_archive_results
from pitchmart.model.fixtures import get_latest_fixtures, is_scored, read_results
from pitchmart.ratings import elo, schedule, styles
from pitchmart.ratings.forecast import OUTCOMES, GoalModel
from pitchmart.sources.landing import read_landed
from pitchmart.storage.tables import Store

FORECAST_FROM = "2025-07-01"

log = logging.getLogger(__name__)


def elo_ratings(
    spark: SparkSession, data_dir: str, k_factor: float = elo.K_FACTOR
) -> DataFrame:
    """Compute Elo ratings within each competition by replaying its results in chronological order.

    Every team starts at 1500. A match transfers up to `k_factor` points between the two teams, in
    proportion to the difference between the actual and expected result.
    """
    return elo.compute_elo_ratings(read_results(spark, data_dir), k_factor)


def schedule_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate all clubs on a single scale, adjusted for strength of schedule.

    Raw points overrate clubs in weak leagues. Results against higher-rated opponents count for more,
    so clubs that have never played each other can be compared. The mean rating is 1.
    """
    return schedule.compute_schedule_adjusted_ratings(
        read_archive_results(spark, data_dir)
    )


def team_style_clusters(
    spark: SparkSession, data_dir: str, min_matches: int = styles.MIN_MATCHES
) -> DataFrame:
    """Cluster clubs into four playing styles by goals scored, goals conceded and draw rate.

    Only clubs with at least `min_matches` archived results are included. Cluster ids are arbitrary.
    """
    return styles.cluster_styles(
        styles.build_club_profiles(read_archive_results(spark, data_dir), min_matches)
    )


def predict_match_outcome(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: str = FORECAST_FROM,
) -> DataFrame:
    """Predict win, draw and loss probabilities for results on or after `since`, training only on earlier ones.

    Model and baseline log loss are logged and written to the `outcome_accuracy` table.
    """
    model, holdout = _fit_and_hold_out(spark, data_dir, since)
    probabilities = model.with_probabilities(holdout.where(is_scored()))
    store = Store(spark, output_dir)
    predictions = store.write(
        "outcome_predictions",
        probabilities.select(
            "record_id", match_result("ft_home", "ft_away").alias("result"), *OUTCOMES
        ),
    )
    log.info(
        "match outcomes: %s",
        store.write("outcome_accuracy", model.log_losses(predictions)).first().asDict(),
    )
    return predictions


def forecast_goals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: str = FORECAST_FROM,
) -> DataFrame:
    """Forecast expected goals for all fixtures on or after `since`, training only on earlier results.

    Model and baseline mean squared error are logged and written to the `goal_accuracy` table.
    """
    model, holdout = _fit_and_hold_out(spark, data_dir, since)
    fixtures = holdout.select(
        "record_id",
        "home_team",
        "away_team",
        "ft_home",
        "ft_away",
        is_scored().alias("scored"),
    )
    store = Store(spark, output_dir)
    forecasts = store.write("goal_forecasts", model.with_expected_goals(fixtures))
    log.info(
        "goal forecasts: %s",
        store.write("goal_accuracy", model.squared_errors(forecasts)).first().asDict(),
    )
    return forecasts.drop("ft_home", "ft_away")


def _fit_and_hold_out(
    spark: SparkSession, data_dir: str, since: str
) -> tuple[GoalModel, DataFrame]:
    """Return the model fitted on results before `since`, and the holdout fixtures from that date on.

    All records of a fixture share the same date, so the feed can be split before deduplication.
    """
    cutoff_date = date.fromisoformat(since)
    feed = read_landed(spark, data_dir, "match_feed")
    is_before_cutoff = parse_day("date_text") < cutoff_date
    return GoalModel.fit(
        get_latest_fixtures(feed.where(is_before_cutoff)), cutoff_date
    ), get_latest_fixtures(feed.where(~is_before_cutoff))
