"""Entry points that each build one model table from the landed tables."""

from pyspark.sql import DataFrame, SparkSession

from pitchmart.functions.scores import score_to_json
from pitchmart.model.views import register_catalog
from pitchmart.model.warehouse import Model

# Pre-aggregate the fact table by date and round to keep the dimension joins small.
FIXTURES_BY_MONTH_AND_MATCHDAY = """
    SELECT year_month, round_no, sum(fixtures) AS fixtures, sum(played) AS played, sum(goals) AS total_goals
    FROM (
        SELECT match_date, round, count(*) AS fixtures, count_if(match_state = 'played') AS played,
               sum(total_goals) AS goals
        FROM fb_fact_matches
        GROUP BY match_date, round
    )
    JOIN fb_dim_calendar ON match_date = day_val
    JOIN fb_dim_round USING (round)
    GROUP BY year_month, round_no
"""


def dim_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct match dates with their year and month.

    Scheduled matches are included. Dates without a match have no row, and unparseable dates share a
    single all-null row.
    """
    return Model.from_landing(spark, data_dir).dim_calendar


def dim_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered clubs with the normalized name used as their join key.

    Normalization strips a trailing ' FC' and converts to upper case. Clubs with the same key remain separate rows.
    """
    return Model.from_landing(spark, data_dir).dim_teams


def dim_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matchday labels with their parsed round number.

    Labels are free text. The number is the first sequence of digits, or null for a label such as 'Final'.
    """
    return Model.from_landing(spark, data_dir).dim_round


def fact_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per match record, with flattened scores, total goals, result and state.

    A record is 'played' if it has a full-time score and 'scheduled' otherwise, regardless of its date.
    Records are not deduplicated; use `merge_latest_results` for one row per fixture.
    """
    return Model.from_landing(spark, data_dir).fact_matches


def fact_team_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per team and match record, with points and result.

    A win earns 3 points and a draw 1. If either side's goals are null there are no points and no
    result.
    """
    return Model.from_landing(spark, data_dir).fact_team_matches


def agg_team_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate played matches, goals and points by team and month.

    Teams are grouped by their raw names. Matches with an unparseable date are grouped under a null month.
    """
    return Model.from_landing(spark, data_dir).agg_team_month


def resolve_matches_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve both clubs of each match record by alias and full name, and serialize score arrays as JSON.

    Matching is case-insensitive but otherwise exact. An unmatched team gets nulls, and a team that
    matches several clubs fans out into multiple rows.
    """
    resolved = Model.from_landing(spark, data_dir).resolved_matches_exact
    return resolved.withColumns(
        {column: score_to_json(column) for column in ("ht_score", "ft_score")}
    )


def resolve_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve both clubs in the match fact table by alias and normalized name.

    Matching ignores case and a trailing ' FC'. An unmatched team gets nulls, and a team that matches
    several clubs fans out into multiple rows.
    """
    return Model.from_landing(spark, data_dir).resolved_matches


def sql_view_catalog(
    spark: SparkSession,
    data_dir: str,
    sql: str = FIXTURES_BY_MONTH_AND_MATCHDAY,
    source: str = "tables",
) -> DataFrame:
    """Register the source and model views and run `sql`, which defaults to fixtures per month and matchday.

    `source` selects the input of the model views: the landed `tables` or the latest fetched `documents`.
    """
    register_catalog(spark, data_dir, source)
    return spark.sql(sql)
