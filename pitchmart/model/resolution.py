"""Resolve the team names in match records to registered clubs.

A name is looked up case-insensitively in the alias table, then the alias target (or the name itself)
is looked up in the teams table. Both steps are combined into one lookup table keyed by spelling, so
matches are joined once per side. Aliases are not transitive. Duplicate aliases and clubs with the
same name fan a match out into multiple rows, and an unmatched team gets nulls.

There are two matching rules, and neither subsumes the other. The exact rule compares full names. The
normalized rule ignores a trailing ' FC' on team and club names, but not on alias targets.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    lit,
    struct,
    upper,
    when,
)

from pitchmart.functions.names import CLUB_SUFFIX, has_suffix, strip_suffix
from pitchmart.operators.joins import LookupKeyUsage, Roles, lazy_lookup_join
from pitchmart.operators.sizing import SizedTable

# Join key of a normalized lookup table: the upper-cased name, and whether the original ended in exactly ' FC'.
SPELLING_KEY = ["spelling", "has_suffix"]

MATCH_COLUMNS = ["match_date", "match_time", "round", "home_team", "away_team"]
SCORE_COLUMNS = [
    "ht_home",
    "ht_away",
    "ft_home",
    "ft_away",
    "total_goals",
    "result",
    "match_state",
]
LINK_COLUMNS = ["home_team_api_id", "home_team_pg", "away_team_api_id", "away_team_pg"]
RESOLVED_COLUMNS = MATCH_COLUMNS + SCORE_COLUMNS + LINK_COLUMNS
CLUB_COLUMNS = {
    "teamApiId": "team_api_id",
    "teamFifaApiId": "team_fifa_api_id",
    "teamLongName": "team_long_name",
    "teamShortName": "team_short_name",
}


def spelling_key_columns(name_col: str) -> list[Column]:
    """Return the `SPELLING_KEY` expressions for a name column. 'X FC' and 'X fc' differ in the suffix flag."""
    return [upper(name_col), has_suffix(name_col)]


def home_away_spelling_keys() -> dict[str, list[Column]]:
    """Return the keys that join `home_team` and `away_team` to a normalized lookup table, by column prefix."""
    return {
        "home_": spelling_key_columns("home_team"),
        "away_": spelling_key_columns("away_team"),
    }


def look_up_names(
    matches: DataFrame, directory: DataFrame | SizedTable, keys: list[str], roles: Roles
) -> DataFrame:
    """Left-join a lookup table. Most of its keys are unused, so a large one is pruned to those in `matches`.

    If it is still too large to broadcast, a match is shuffled only for a side whose join key is infrequent.
    """
    return LookupKeyUsage(matches, roles).tiered_join(directory, keys)


def build_exact_lookup(aliases: DataFrame, teams: DataFrame) -> DataFrame:
    """Map each upper-cased `spelling` to its `canonical_name` and club, using the exact rule."""
    clubs = teams.select(
        upper("teamLongName").alias("club_key"),
        *(col(old).alias(new) for old, new in CLUB_COLUMNS.items()),
    )
    alias_entries = aliases.select(
        upper("sourceName").alias("spelling"),
        col("canonicalName").alias("canonical_name"),
    )
    target = coalesce(upper("canonical_name"), "spelling")
    direct_entries = clubs.withColumns(
        {"spelling": col("club_key"), "canonical_name": lit(None)}
    )
    return _build_name_lookup(
        alias_entries.withColumn("club_key", target), clubs, direct_entries
    )


def build_normalized_lookup(aliases: DataFrame, clubs: DataFrame) -> DataFrame:
    """Map each `SPELLING_KEY` to its clubs using the normalized rule; `redirected` flags use of an alias target.

    `clubs` must have `team_name_norm`. Its other columns are passed through to the lookup table.
    """
    clubs = clubs.withColumnRenamed("team_name_norm", "club_key")
    # An alias that ends in ' FC' matches both names with that exact suffix and names that end in ' fc'.
    suffix_flags = when(has_suffix("spelling"), lit([False, True])).otherwise(
        lit([False])
    )
    alias_entries = aliases.select(
        upper("sourceName").alias("spelling"), upper("canonicalName").alias("target")
    )
    fallback_key = when(col("has_suffix"), strip_suffix("spelling")).otherwise(
        col("spelling")
    )
    alias_entries = alias_entries.withColumn(
        "has_suffix", explode(suffix_flags)
    ).select(
        *SPELLING_KEY,
        coalesce("target", fallback_key).alias("club_key"),
        col("target").isNotNull().alias("redirected"),
    )
    # Without an alias, a club matches on its normalized name, with or without the suffix.
    suffix = when(col("has_suffix"), CLUB_SUFFIX).otherwise("")
    direct_entries = clubs.withColumn(
        "has_suffix", explode(lit([False, True]))
    ).withColumns({"spelling": concat("club_key", suffix), "redirected": lit(False)})
    return _build_name_lookup(alias_entries, clubs, direct_entries)


def build_full_lookup(aliases: DataFrame, team_dim: DataFrame) -> DataFrame:
    """Return every `SPELLING_KEY`-to-club mapping, duplicates included, with the id and registered name (`team_pg`)."""
    clubs = team_dim.select(
        "team_name_norm",
        col("teamApiId").alias("team_api_id"),
        col("teamLongName").alias("team_pg"),
    )
    return build_normalized_lookup(aliases, clubs).drop("redirected")


def club_directory(aliases: DataFrame, team_dim: DataFrame) -> DataFrame:
    """Build a lookup table with one row per `SPELLING_KEY`, keeping the smallest club id to prevent join fan-out."""
    min_id_club = F.min(
        struct(
            col("teamApiId").alias("team_api_id"),
            col("teamLongName").alias("team_long_name"),
        )
    )
    clubs = (
        team_dim.where(col("teamApiId").isNotNull())
        .groupBy("team_name_norm")
        .agg(min_id_club.alias("club"))
    )
    grouped = build_normalized_lookup(aliases, clubs).groupBy(*SPELLING_KEY)
    return grouped.agg(
        F.min("club").alias("club"), F.max("redirected").alias("redirected")
    ).select(*SPELLING_KEY, "club.*", "redirected")


def hit_directory(aliases: DataFrame, team_dim: DataFrame) -> DataFrame:
    """Count the resolved rows (`hits`) per `SPELLING_KEY` and registered name (`team_pg`)."""
    clubs = team_dim.groupBy(
        "team_name_norm", col("teamLongName").alias("team_pg")
    ).count()
    grouped = build_normalized_lookup(aliases, clubs).groupBy(*SPELLING_KEY, "team_pg")
    return grouped.agg(F.sum(coalesce("count", lit(1))).alias("hits"))


def resolve_matches_exact(
    matches: DataFrame, aliases: DataFrame, teams: DataFrame, lazy: bool = False
) -> DataFrame:
    """Enrich match records with the alias target and registered club of both sides, using the exact rule.

    Set `lazy` for views: no jobs are triggered, and Spark chooses the join strategy at query time.
    """
    join = (
        partial(lazy_lookup_join, spread_by=["date", "team1", "team2"])
        if lazy
        else look_up_names
    )
    roles = {"home_": [upper("team1")], "away_": [upper("team2")]}
    return join(
        matches, build_exact_lookup(aliases, teams), ["spelling"], roles
    ).select(
        "round",
        "date",
        "time",
        "team1",
        "team2",
        col("score.ht").alias("ht_score"),
        col("score.ft").alias("ft_score"),
        *(f"{prefix}canonical_name" for prefix in roles),
        *(prefix + column for prefix in roles for column in CLUB_COLUMNS.values()),
    )


def resolve_matches(
    fact: DataFrame, aliases: DataFrame, team_dim: DataFrame, lazy: bool = False
) -> DataFrame:
    """Enrich the match fact table with both clubs' id and registered name (`*_team_pg`), using the normalized rule.

    See `resolve_matches_exact` for `lazy`.
    """
    join = (
        partial(lazy_lookup_join, spread_by=["match_date", "home_team", "away_team"])
        if lazy
        else look_up_names
    )
    return join(
        fact,
        build_full_lookup(aliases, team_dim),
        SPELLING_KEY,
        home_away_spelling_keys(),
    ).select(*RESOLVED_COLUMNS)


def _build_name_lookup(
    alias_entries: DataFrame, clubs: DataFrame, direct_entries: DataFrame
) -> DataFrame:
    """Left-join aliases to their clubs, then union the club names that no alias overrides."""
    alias_entries = alias_entries.where(col("spelling").isNotNull())
    unaliased_entries = direct_entries.where(col("spelling").isNotNull()).join(
        alias_entries.select("spelling").distinct(), "spelling", "left_anti"
    )
    return (
        alias_entries.join(clubs, "club_key", "left")
        .unionByName(unaliased_entries)
        .drop("club_key")
    )
