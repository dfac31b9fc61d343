"""Fuzzy name matching by edit distance and trigram similarity. The searches are exhaustive: no pair is missed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    trim,
    upper,
    xxhash64,
)

from pitchmart.functions.names import normalize
from pitchmart.functions.players import birth_date
from pitchmart.operators.edit_distance import edit_distance_join
from pitchmart.operators.graph import connected_components
from pitchmart.operators.joins import lookup_join
from pitchmart.operators.latest import top_per_key
from pitchmart.operators.set_similarity import find_similar_pairs
from pitchmart.operators.sizing import measure
from pitchmart.storage.scratch import checkpoint

MAX_EDITS = 2
MIN_SIMILARITY = 0.7
IDS_PER_CHUNK = 8


def find_nearest_clubs(
    names: DataFrame, team_dim: DataFrame, max_distance: int = MAX_EDITS
) -> DataFrame:
    """Match each `team_name` to the nearest club by edit distance of normalized names; ties go to the smallest id."""
    names = checkpoint(names.select("team_name", normalize("team_name").alias("text")))
    clubs = top_per_key(
        team_dim, ["team_name_norm"], [asc_nulls_last("teamApiId")]
    ).select(
        col("team_name_norm").alias("text"),
        col("teamApiId").alias("team_api_id"),
        col("teamLongName").alias("team_long_name"),
    )
    candidates = edit_distance_join(names, clubs, max_distance).join(
        clubs.withColumnRenamed("text", "right_text"), "right_text"
    )
    nearest = top_per_key(
        candidates, ["left_text"], [asc("distance"), asc("team_api_id")]
    )
    return names.join(nearest, col("text") == col("left_text")).select(
        "team_name", "team_api_id", "team_long_name", "distance"
    )


def find_duplicate_players(
    players: DataFrame, max_distance: int = MAX_EDITS
) -> DataFrame:
    """Return id pairs with the same birth date and names within `max_distance`, with their minimum `distance`."""
    ordered_ids = least("left_id", "right_id").alias("player_id_a"), greatest(
        "left_id", "right_id"
    ).alias("player_id_b")
    return (
        find_duplicate_row_pairs(players, max_distance)
        .groupBy(*ordered_ids)
        .agg(F.min("distance").alias("distance"))
    )


def find_duplicate_row_pairs(
    players: DataFrame, max_distance: int = MAX_EDITS
) -> DataFrame:
    """Return `left_id`, `right_id` and `distance` for the row pairs that `find_duplicate_players` aggregates.

    Ids that share a birth date and name are salted into small chunks to spread a skewed group over many tasks.
    """
    normalized = _normalize_players(players)
    chunk_counts = normalized.groupBy("born", "text").agg(
        ceil(count("*") / IDS_PER_CHUNK).alias("pieces")
    )
    hot_keys = measure(chunk_counts.where("pieces > 1"))
    num_chunks = coalesce("pieces", lit(1))
    salted = lookup_join(normalized, hot_keys, ["born", "text"]).select(
        *normalized.columns, pmod(xxhash64("id"), num_chunks)
    )

    roles = {
        f"{side}_": [col("born"), col(f"{side}_text")] for side in ("left", "right")
    }
    pairs = lookup_join(
        edit_distance_join(normalized, None, max_distance, within=["born"]),
        hot_keys,
        ["born", "text"],
        roles,
    )
    for prefix in roles:
        pairs = pairs.withColumn(
            "piece", explode(sequence(lit(0), coalesce(f"{prefix}pieces", lit(1)) - 1))
        )
        ids = salted.toDF("born", f"{prefix}text", f"{prefix}id", "piece")
        pairs = pairs.join(ids.hint("merge"), ["born", f"{prefix}text", "piece"])
    return pairs.where(col("left_id") != col("right_id")).select(
        "left_id", "right_id", "distance"
    )


def assign_master_ids(players: DataFrame, max_distance: int = MAX_EDITS) -> DataFrame:
    """Map each `player_api_id` to the smallest id in its connected component of duplicates.

    Ids with the same birth date and name are linked to the group's smallest id instead of
    pairwise, which avoids a quadratic number of edges.
    """
    normalized = _normalize_players(players)
    name_groups = measure(
        normalized.groupBy("born", "text").agg(F.min("id").alias("first_id"))
    )
    exact_edges = lookup_join(normalized, name_groups, ["born", "text"]).select(
        "id", "first_id"
    )

    fuzzy_pairs = edit_distance_join(
        name_groups.rows, None, max_distance, within=["born"]
    ).where(col("distance") > 0)
    roles = {
        f"{side}_": [col("born"), col(f"{side}_text")] for side in ("left", "right")
    }
    fuzzy_edges = lookup_join(fuzzy_pairs, name_groups, ["born", "text"], roles).select(
        "left_first_id", "right_first_id"
    )

    components = connected_components(exact_edges.union(fuzzy_edges).toDF("a", "b"))
    ids = players.select(col("player_api_id").alias("node")).dropna().distinct()
    return ids.join(components, "node", "left").select(
        col("node").alias("player_api_id"),
        coalesce("component", "node").alias("master_player_id"),
    )


def find_similar_names(
    matches: DataFrame, threshold: float = MIN_SIMILARITY
) -> DataFrame:
    """Return pairs of upper-cased team names whose trigram similarity meets `threshold`."""
    names = matches.select(explode(array("team1", "team2")).alias("name")).distinct()
    return find_similar_pairs(
        names.select(upper("name").alias("text")), threshold
    ).toDF("name_a", "name_b", "similarity")


def _normalize_players(players: DataFrame) -> DataFrame:
    """Return distinct rows of birth date (`born`), trimmed upper-case name (`text`) and `id`, dropping any with nulls."""
    normalized = players.select(
        birth_date().alias("born"),
        upper(trim("player_name")).alias("text"),
        col("player_api_id").alias("id"),
    )
    return checkpoint(normalized.distinct().dropna())
