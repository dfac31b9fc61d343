"""Entry points for name and record matching on the landing tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from pitchmart import schemas
from pitchmart.matching import links, spelling
from pitchmart.matching.learned import NameMatcher, label_alias_sources
from pitchmart.model.warehouse import Model
from pitchmart.quality.names import find_unresolved_names
from pitchmart.sources.landing import LandedRecords, read_landed
from pitchmart.storage.scratch import checkpoint
from pitchmart.storage.tables import Store

log = logging.getLogger(__name__)


def alias_chain_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve aliases transitively to their final name and flag cycles.

    Standard name resolution follows only one hop, so an alias that needs multiple `hops`, such as that of
    a club renamed twice, does not reach its final name. Use `repair_aliases` to fix this.
    """
    return links.resolve_alias_chains(LandedRecords(spark, data_dir).aliases)


def repair_aliases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the alias list so that every entry resolves to exactly one club name in a single hop.

    Name resolution follows only one hop and keeps a target's ' FC' suffix, and duplicate aliases fan out
    match rows. The CSV table `repaired_aliases` avoids all three problems. Returns the status of every
    source so that excluded ones can be reviewed manually.
    """
    model = Model.from_landing(spark, data_dir)
    store = Store(spark, output_dir)
    alias_statuses = store.write(
        "alias_verdicts", links.classify_aliases(model.records.aliases, model.dim_teams)
    )
    repaired = (
        alias_statuses.select("source_key", "club_name")
        .dropna()
        .toDF(*schemas.TEAM_ALIASES.names)
    )
    Store(spark, store.path, "csv").table("repaired_aliases").replace(repaired)
    return alias_statuses


def club_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster names that are connected by aliases or shared club ids.

    Each cluster should represent one club and is labelled with its smallest name. An unusually large
    cluster suggests an incorrect alias or id.
    """
    landed = LandedRecords(spark, data_dir)
    return links.cluster_names(
        landed.aliases, landed.teams, read_landed(spark, data_dir, "match_archive")
    )


def alias_suggestions(
    spark: SparkSession, data_dir: str, max_distance: int = spelling.MAX_EDITS
) -> DataFrame:
    """Suggest the closest registered club for each unresolved, misspelt name.

    Normalized names are compared by edit distance, up to `max_distance`. Ties go to the smallest id.
    """
    model = Model.from_landing(spark, data_dir)
    unresolved = find_unresolved_names(model.fact_matches, model.club_directory)
    return spelling.find_nearest_clubs(unresolved, model.dim_teams, max_distance)


def duplicate_players(
    spark: SparkSession, data_dir: str, max_distance: int = spelling.MAX_EDITS
) -> DataFrame:
    """Find pairs of player ids that probably refer to the same person.

    Pairs share a date of birth and have names within a case-insensitive edit distance of `max_distance`.
    """
    return spelling.find_duplicate_players(
        read_landed(spark, data_dir, "players"), max_distance
    )


def player_master_ids(
    spark: SparkSession, data_dir: str, max_distance: int = spelling.MAX_EDITS
) -> DataFrame:
    """Map each player id to a master id, the smallest id in its group of duplicates.

    Groups are the connected components of the `duplicate_players` pairs. An id with no duplicates maps to itself.
    """
    return spelling.assign_master_ids(
        read_landed(spark, data_dir, "players"), max_distance
    )


def similar_team_names(
    spark: SparkSession, data_dir: str, threshold: float = spelling.MIN_SIMILARITY
) -> DataFrame:
    """Find near-duplicate team names in the feed without using an alias list.

    Returns every pair of upper-cased names whose character trigram sets have a Jaccard similarity of
    at least `threshold`.
    """
    return spelling.find_similar_names(
        LandedRecords(spark, data_dir).matches, threshold
    )


def learned_name_matcher(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, folds: int = 7
) -> DataFrame:
    """Train a name matcher on the alias list and evaluate it on a holdout set.

    The aliases of one in every `folds` clubs are held out from training. Holdout accuracy is logged
    and written to the `matcher_accuracy` table.
    """
    landed = LandedRecords(spark, data_dir)
    store = Store(spark, output_dir)
    labelled = checkpoint(label_alias_sources(landed.aliases, landed.teams))
    is_holdout = col("true_team_api_id") % folds == 0
    matcher = NameMatcher.fit(labelled.where(~is_holdout), landed.teams)
    predictions = store.write(
        "matcher_predictions", matcher.predict(labelled.where(is_holdout))
    )

    is_correct = (col("predicted_team_api_id") == col("true_team_api_id")).cast(
        "double"
    )
    accuracy = predictions.agg(
        count("*").alias("held_out_sources"), avg(is_correct).alias("accuracy")
    )
    log.info(
        "name matcher: %s", store.write("matcher_accuracy", accuracy).first().asDict()
    )
    return predictions
