"""Data quality reports on team name resolution, for maintainers of the alias list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    upper,
    when,
    zeroifnull,
)

from pitchmart.functions.dates import season_start_year
from pitchmart.functions.names import has_suffix, normalize
from pitchmart.model.resolution import (
    SPELLING_KEY,
    build_exact_lookup,
    build_normalized_lookup,
    spelling_key_columns,
)
from pitchmart.model.star import dim_teams
from pitchmart.operators.joins import lookup_join, plain_lookup_join


def summarize_name_usage(fact_matches: DataFrame) -> DataFrame:
    """Return each raw `team_name` with its count of home and away `appearances` and its first and last match date."""
    sides = fact_matches.select(
        "match_date", explode(array("home_team", "away_team")).alias("team_name")
    )
    return (
        sides.dropna(subset="team_name")
        .groupBy("team_name")
        .agg(
            count("*").alias("appearances"),
            F.min("match_date").alias("first_date"),
            F.max("match_date").alias("last_date"),
        )
    )


def find_unresolved_names(
    fact_matches: DataFrame, club_directory: DataFrame
) -> DataFrame:
    """Return the names that resolve to no club, with the reason: a missing alias or an unknown alias target."""
    names = plain_lookup_join(
        summarize_name_usage(fact_matches),
        club_directory,
        SPELLING_KEY,
        {"": spelling_key_columns("team_name")},
    )
    reason = when(col("redirected"), "unknown_alias_target").otherwise("no_alias")
    return names.where(col("team_api_id").isNull()).select(
        "team_name", reason.alias("reason"), "appearances", "first_date", "last_date"
    )


def compute_resolution_coverage(
    fact_matches: DataFrame, hit_directory: DataFrame
) -> DataFrame:
    """Count the match sides that are unresolved or cause join fan-out, per `competition` and season."""
    team_name = explode(array("home_team", "away_team")).alias("team_name")
    sides = fact_matches.select(
        "competition", season_start_year("match_date").alias("season"), team_name
    )
    name_counts = sides.groupBy(*sides.columns).agg(count("*").alias("uses"))
    resolution_stats = hit_directory.groupBy(*SPELLING_KEY).agg(
        count("team_pg").alias("club_names"), (F.sum("hits") > 1).alias("multiplies")
    )

    def sum_uses_if(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("uses"))))

    is_unresolved = zeroifnull("club_names") == 0
    return (
        lookup_join(
            name_counts,
            resolution_stats,
            SPELLING_KEY,
            {"": spelling_key_columns("team_name")},
        )
        .groupBy("competition", "season")
        .agg(
            F.sum("uses").alias("sides"),
            sum_uses_if(is_unresolved).alias("unresolved_sides"),
            sum_uses_if(col("multiplies")).alias("multiplied_sides"),
            count_if(is_unresolved).alias("unresolved_names"),
            (sum_uses_if(~is_unresolved) / F.sum("uses")).alias("resolved_share"),
        )
    )


def find_resolver_disagreements(
    fact_matches: DataFrame, aliases: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return the name-to-club mappings produced by only one of the two resolution rules, exact or normalized."""
    aliases = aliases.distinct()
    clubs = dim_teams(teams).select(
        "team_name_norm", col("teamApiId").alias("team_api_id")
    )
    exact_lookup = build_exact_lookup(aliases, teams).select(
        "spelling", "team_api_id", lit(True).alias("exact")
    )
    normalized_lookup = build_normalized_lookup(aliases, clubs).select(
        *SPELLING_KEY, "team_api_id", lit(False).alias("exact")
    )
    mappings = exact_lookup.unionByName(
        normalized_lookup, allowMissingColumns=True
    ).dropna(subset="team_api_id")

    rule_applies = col("exact") | (col("has_suffix") == has_suffix("team_name"))
    return (
        summarize_name_usage(fact_matches)
        .join(mappings, (upper("team_name") == col("spelling")) & rule_applies)
        .groupBy("team_name", "team_api_id", "appearances")
        .agg(
            bool_or("exact").alias("by_exact"),
            bool_or(~col("exact")).alias("by_normalized"),
        )
        .where(col("by_exact") != col("by_normalized"))
        .withColumn("found_by", when(col("by_exact"), "exact").otherwise("normalized"))
        .select("team_name", "team_api_id", "found_by", "appearances")
    )


def audit_aliases(aliases: DataFrame, teams: DataFrame) -> DataFrame:
    """Count rows, targets, matching clubs and dangling targets per upper-cased source, and flag chained aliases."""
    pair_counts = (
        aliases.dropna(subset="sourceName")
        .groupBy(
            upper("sourceName").alias("source_key"),
            upper("canonicalName").alias("target"),
        )
        .count()
    )
    club_names = teams.select(
        normalize("teamLongName").alias("target"), lit(True).alias("is_club")
    )
    source_names = aliases.select(
        upper("sourceName").alias("target"), lit(False).alias("is_club")
    )
    target_lookup = (
        club_names.unionByName(source_names)
        .groupBy("target")
        .agg(
            count_if("is_club").alias("namesakes"),
            bool_or(~col("is_club")).alias("is_source"),
        )
    )
    club_count = zeroifnull("namesakes")
    return (
        lookup_join(pair_counts, target_lookup, ["target"])
        .groupBy("source_key")
        .agg(
            F.sum("count").alias("alias_rows"),
            count("target").alias("targets"),
            F.sum(club_count).alias("clubs"),
            count_if(col("target").isNotNull() & (club_count == 0)).alias(
                "dead_targets"
            ),
            (
                count_if(col("is_source") & (col("target") != col("source_key"))) > 0
            ).alias("chained"),
        )
    )
