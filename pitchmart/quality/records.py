"""Row-level validation rules for match records in the feed and the archive."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    broadcast,
    col,
    count,
    explode,
    get,
    greatest,
    length,
    lit,
    trim,
    when,
    zeroifnull,
)

from pitchmart.functions.dates import parse_day
from pitchmart.functions.scores import match_result
from pitchmart.operators.joins import lookup_join
from pitchmart.operators.sizing import fits_broadcast, measure
from pitchmart.rules import MATCH_RULES


def with_rule_violations(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed and add a `broken_rules` array, which is empty for valid records."""

    def is_blank(team_col: str) -> Column:
        return col(team_col).isNull() | (trim(team_col) == "")

    def is_malformed_score(score_col: str) -> Column:
        is_well_formed = (
            (array_size(score_col) == 2)
            & (get(score_col, 0) >= 0)
            & (get(score_col, 1) >= 0)
        )
        return col(score_col).isNotNull() & ~is_well_formed.eqNullSafe(True)

    def ht_exceeds_ft(side_index: int) -> Column:
        return get("score.ht", side_index) > get("score.ft", side_index)

    rules = {
        "missing_team": is_blank("team1") | is_blank("team2"),
        "long_team": greatest(length("team1"), length("team2"))
        > MATCH_RULES.max_length["home_team"],
        "same_team": col("team1") == col("team2"),
        "bad_date": parse_day("date_text").isNull(),
        "bad_ft": is_malformed_score("score.ft"),
        "bad_ht": is_malformed_score("score.ht"),
        "ht_exceeds_ft": ht_exceeds_ft(0) | ht_exceeds_ft(1),
    }
    return _deduplicate_feed(feed).withColumn(
        "broken_rules", _true_condition_names(rules)
    )


def find_archive_issues(archive: DataFrame, teams: DataFrame) -> DataFrame:
    """Return one row per archive `id` and `issue`: unknown club, name mismatch, wrong result label or duplicate."""
    register = teams.groupBy("team_api_id").agg(
        lit(True).alias("known"),
        F.min("team_long_name").alias("name"),
        F.max("team_long_name").alias("last_name"),
    )
    match_key = ["match_date", "home_team_id", "away_team_id"]
    by_match = archive.dropna(subset=match_key).groupBy(*match_key)
    duplicates = by_match.agg(
        F.min("id").alias("first_id"), count("*").alias("entries")
    ).where(col("entries") > 1)

    join_keys_by_prefix = {
        f"{side}_": [col(f"{side}_team_id")] for side in ("home", "away")
    }
    enriched = lookup_join(
        lookup_join(archive, duplicates, match_key),
        register,
        ["team_api_id"],
        join_keys_by_prefix,
    )

    def is_unknown_team(side: str) -> Column:
        return col(f"{side}_team_id").isNotNull() & col(f"{side}_known").isNull()

    def has_name_mismatch(side: str) -> Column:
        archive_name = col(f"{side}_team")
        return (archive_name != col(f"{side}_name")) | (
            archive_name != col(f"{side}_last_name")
        )

    has_goals = col("home_team_goal").isNotNull() & col("away_team_goal").isNotNull()
    issues = {
        "unknown_team": is_unknown_team("home") | is_unknown_team("away"),
        "name_mismatch": has_name_mismatch("home") | has_name_mismatch("away"),
        "wrong_result": has_goals
        & (col("result_label") != match_result("home_team_goal", "away_team_goal")),
        "repeated_match": col("id") > col("first_id"),
    }
    return enriched.select("id", explode(_true_condition_names(issues)).alias("issue"))


def _deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Drop duplicate rows. Redeliveries are exact copies, so only rows with a duplicate id need a shuffle."""
    record_key = zeroifnull("record_id")
    duplicate_ids, size_bytes = measure(
        feed.groupBy(record_key.alias("_repeated"))
        .count()
        .where("count > 1")
        .drop("count")
    )
    if not fits_broadcast(feed.sparkSession, size_bytes):
        return feed.distinct()
    unique_rows, duplicate_rows = (
        feed.join(broadcast(duplicate_ids), record_key == col("_repeated"), how)
        for how in ("anti", "semi")
    )
    return unique_rows.union(duplicate_rows.distinct())


def _true_condition_names(conditions: Mapping[str, Column]) -> Column:
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
