"""Resolve and cluster names that are transitively linked by aliases and club ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lit, upper, when

from pitchmart.functions.names import normalize
from pitchmart.functions.scores import explode_home_away
from pitchmart.operators.graph import connected_components, resolve_pointer_chains
from pitchmart.operators.joins import lookup_join
from pitchmart.operators.sizing import measure
from pitchmart.storage.scratch import checkpoint


def resolve_alias_chains(aliases: DataFrame) -> DataFrame:
    """Resolve each upper-cased source to its final name, setting `in_loop` if the chain reaches a cycle.

    A source with multiple targets follows the lexicographically smallest.
    """
    edges = _build_alias_edges(aliases).where(col("a") != col("b"))
    pointers = edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("target"))
    return resolve_pointer_chains(pointers).select(
        col("node").alias("source_key"),
        col("end").alias("final_name"),
        col("hops").cast("int"),
        col("end").isNull().alias("in_loop"),
    )


def classify_aliases(aliases: DataFrame, team_dim: DataFrame) -> DataFrame:
    """Return the resolution `status` and normalized `club_name` for each upper-cased source that has a target.

    Targets match a club with or without their trailing ' FC'. If none of a source's targets match,
    its smallest target is followed as the next source. The status is 'direct' or 'chained' if the
    chain ends at exactly one club name, and otherwise 'ambiguous', 'dead_end' or 'loop'.
    """
    club_names = team_dim.select(
        "team_name_norm", col("team_name_norm").alias("club")
    ).distinct()
    lookup_keys = {
        "whole_": [upper("canonicalName")],
        "stripped_": [normalize("canonicalName")],
    }
    source = upper("sourceName")
    target = upper("canonicalName")
    club = coalesce("whole_club", "stripped_club")
    sources = measure(
        lookup_join(
            aliases.dropna().distinct(), club_names, ["team_name_norm"], lookup_keys
        )
        .groupBy(source.alias("node"))
        .agg(
            F.min(club).alias("first_club"),
            F.max(club).alias("last_club"),
            F.min(when(target != source, target)).alias("target"),
        )
    )

    has_next_hop = col("first_club").isNull() & col("target").isNotNull()
    terminal_nodes = sources.rows.where(~has_next_hop).select(
        "node", col("node").alias("end"), lit(0).alias("hops")
    )
    paths = terminal_nodes.unionByName(
        resolve_pointer_chains(sources.rows.where(has_next_hop))
    )
    has_unique_club = col("first_club") == col("last_club")
    status = (
        when(col("end").isNull(), "loop")
        .when(col("first_club").isNull(), "dead_end")
        .when(~has_unique_club, "ambiguous")
        .when(col("hops") > 0, "chained")
        .otherwise("direct")
    )
    return lookup_join(paths, sources, ["node"], {"": [col("end")]}).select(
        col("node").alias("source_key"),
        status.alias("status"),
        when(has_unique_club, col("first_club")).alias("club_name"),
    )


def cluster_names(
    aliases: DataFrame, teams: DataFrame, archive: DataFrame
) -> DataFrame:
    """Return each upper-cased name with its cluster's smallest name and size.

    Names are linked by an alias or a shared club id. Names sharing an id are linked to the smallest
    one rather than pairwise, so the edge count is linear in the number of names.
    """
    archive_names = archive.select(
        explode_home_away(
            club=("home_team_id", "away_team_id"), name=("home_team", "away_team")
        )
    )
    club_names = (
        archive_names.union(teams.select("teamApiId", "teamLongName"))
        .dropna(subset="name")
        .distinct()
    )
    club_names = checkpoint(club_names.select("club", upper("name").alias("a")))
    club_edges = lookup_join(
        club_names, club_names.groupBy("club").agg(F.min("a").alias("b")), ["club"]
    ).drop("club")
    edges = club_edges.unionByName(_build_alias_edges(aliases))

    nodes = edges.select(explode(array("a", "b")).alias("node")).dropna().distinct()
    clustered = nodes.join(connected_components(edges), "node", "left").select(
        col("node").alias("name_key"),
        coalesce("component", "node").alias("cluster_name"),
    )
    clustered = checkpoint(clustered)
    cluster_sizes = clustered.groupBy("cluster_name").agg(
        count("*").alias("cluster_size")
    )
    return lookup_join(clustered, cluster_sizes, ["cluster_name"])


def _build_alias_edges(aliases: DataFrame) -> DataFrame:
    return aliases.select(
        upper("sourceName").alias("a"), upper("canonicalName").alias("b")
    )
