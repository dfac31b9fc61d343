"""Elo ratings per competition.

Each match depends on the ratings produced by earlier ones, so a competition must be replayed in
order. Competitions are processed in parallel, streaming matches and keeping only per-team state in
memory. A competition too large for one task is split into sequential chunks, with the ratings
materialized between chunks.
"""

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, signum, zeroifnull

from pitchmart.operators.windows import partition_into_blocks
from pitchmart.storage.scratch import spill

INITIAL_RATING = 1500.0
K_FACTOR = 20.0
RATING_SCALE = 400.0
# Sized so that one task can sort and replay a chunk in well under a minute.
MATCHES_PER_CHUNK = 5_000_000

TEAM_KEY = ["competition", "team_name"]
MATCH_ORDER = ["match_date", "record_id"]
RATINGS_SCHEMA = "competition string, team_name string, played bigint, rating double"


def compute_elo_ratings(
    results: DataFrame,
    k_factor: float = K_FACTOR,
    piece_matches: int = MATCHES_PER_CHUNK,
) -> DataFrame:
    """Return each team's match count (`played`) and final Elo `rating` per competition."""
    home_score = ((signum(col("ft_home") - col("ft_away")) + 1) / 2).alias("home_score")
    matches = spill(
        results.select(
            "competition", *MATCH_ORDER, "home_team", "away_team", home_score
        )
    )
    max_match_count = (
        matches.groupBy("competition")
        .count()
        .agg(zeroifnull(F.max("count")))
        .first()[0]
    )
    if max_match_count <= piece_matches:
        return _replay_matches(matches, None, k_factor)

    numbered = partition_into_blocks(
        matches, ["competition"], MATCH_ORDER
    ).with_running_sums(number=lit(1))
    chunk_id = floor((col("number") - 1) / piece_matches).alias("turn")
    chunks = spill(numbered.select(*matches.columns, chunk_id), ["turn"])
    ratings = None
    for chunk_index in range(math.ceil(max_match_count / piece_matches)):
        ratings = spill(
            _replay_matches(chunks.where(col("turn") == chunk_index), ratings, k_factor)
        )
    return ratings


def _replay_matches(
    matches: DataFrame, prior_ratings: DataFrame | None, k_factor: float
) -> DataFrame:
    """Apply Elo updates in match order. `prior_ratings` become rows with a null date and opponent, which sort first."""

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_columns = (
            [column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns]
            for batch in batches
        )
        events = (event for columns in batch_columns for event in zip(*columns))
        for competition, competition_events in groupby(events, itemgetter(0)):
            ratings, played = {}, {}
            for (
                _,
                home,
                away,
                home_score,
                prior_played,
                prior_rating,
            ) in competition_events:
                if away is None:
                    ratings[home], played[home] = prior_rating, int(prior_played)
                    continue
                home_rating = ratings.get(home, INITIAL_RATING)
                away_rating = ratings.get(away, INITIAL_RATING)
                delta = k_factor * (
                    home_score
                    - 1 / (1 + 10 ** ((away_rating - home_rating) / RATING_SCALE))
                )
                ratings[home], ratings[away] = home_rating + delta, away_rating - delta
                played[home], played[away] = (
                    played.get(home, 0) + 1,
                    played.get(away, 0) + 1,
                )
            columns = [
                [competition] * len(ratings),
                list(ratings),
                list(played.values()),
                list(ratings.values()),
            ]
            yield pa.record_batch(columns, names=[*TEAM_KEY, "played", "rating"])

    if prior_ratings is None:
        events = matches.withColumns({"played": lit(0), "rating": lit(INITIAL_RATING)})
    else:
        events = matches.unionByName(
            prior_ratings.withColumnRenamed("team_name", "home_team"),
            allowMissingColumns=True,
        )
    return (
        events.repartition("competition")
        .sortWithinPartitions("competition", *MATCH_ORDER)
        .select(
            "competition", "home_team", "away_team", "home_score", "played", "rating"
        )
        .mapInArrow(replay_partition, RATINGS_SCHEMA)
    )
