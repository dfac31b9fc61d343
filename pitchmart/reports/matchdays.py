"""League tables after every matchday, for seasons small enough to process in memory in a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from pitchmart.model.fixtures import SEASON_KEY, unpivot_fixtures

LEAGUE_TABLE_SCHEMA = "competition string, season int, round_no int, team_name string, points long, goal_diff long, rank_pos int"
ROUND_DELTA_COLUMNS = ["own_round", "points", "goal_diff"]
ROWS_PER_BATCH = 20_000


def build_matchday_tables(matches: DataFrame) -> DataFrame:
    """Return one `LEAGUE_TABLE_SCHEMA` row per season, matchday (`own_round`) and team. Only the input matches are shuffled."""

    def compute_season_standings(
        season_index: int,
        team_indices: np.ndarray,
        round_numbers: np.ndarray,
        *deltas: np.ndarray,
    ) -> np.ndarray:
        (rounds, row_indices), (teams, column_indices) = (
            np.unique(values, return_inverse=True)
            for values in (round_numbers, team_indices)
        )
        standings = np.zeros((6, len(rounds), len(teams)), np.int64)
        standings[0], standings[1], standings[2] = season_index, rounds[:, None], teams
        points, goal_diff, rank = standings[3:]
        for total, delta in zip((points, goal_diff), deltas, strict=True):
            np.add.at(total, (row_indices, column_indices), delta)
            total.cumsum(axis=0, out=total)

        rank_order = np.arange(len(rounds))[:, None], np.lexsort((-goal_diff, -points))
        is_tied = (np.diff(points[rank_order]) == 0) & (
            np.diff(goal_diff[rank_order]) == 0
        )
        positions = np.ones_like(rank)
        positions[:, 1:] = np.where(is_tied, 1, np.arange(2, len(teams) + 1))
        rank[rank_order] = np.maximum.accumulate(positions, axis=1)
        return standings.reshape(len(standings), -1)

    def to_record_batch(
        seasons: pa.RecordBatch, team_names: pa.Array, standings: list[np.ndarray]
    ) -> pa.RecordBatch:
        season_indices, round_no, team_indices, points, goal_diff, rank = (
            np.concatenate(standings, axis=1)
        )
        return pa.record_batch(
            {
                **{name: seasons[name].take(season_indices) for name in SEASON_KEY},
                "round_no": round_no.astype(np.int32),
                "team_name": team_names.take(team_indices),
                "points": points,
                "goal_diff": goal_diff,
                "rank_pos": rank.astype(np.int32),
            }
        )

    def compute_partition_standings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for seasons in filter(len, batches):
            sides = seasons["sides"].flatten()
            encoded_names = sides.field("team_name").dictionary_encode()
            values = np.stack(
                [
                    column.to_numpy()
                    for column in (
                        encoded_names.indices,
                        *map(sides.field, ROUND_DELTA_COLUMNS),
                    )
                ]
            )
            end_offsets = seasons["sides"].value_lengths().to_numpy().cumsum()
            buffer, buffered_rows = [], 0
            for season_index, season_values in enumerate(
                np.split(values, end_offsets[:-1], axis=1)
            ):
                buffer.append(compute_season_standings(season_index, *season_values))
                buffered_rows += buffer[-1].shape[1]
                if buffered_rows >= ROWS_PER_BATCH or season_index == len(seasons) - 1:
                    yield to_record_batch(seasons, encoded_names.dictionary, buffer)
                    buffer, buffered_rows = [], 0

    by_season = unpivot_fixtures(
        matches.repartition(*SEASON_KEY), *SEASON_KEY, "own_round"
    ).groupBy(*SEASON_KEY)
    return by_season.agg(
        collect_list(struct("team_name", *ROUND_DELTA_COLUMNS)).alias("sides")
    ).mapInArrow(compute_partition_standings, LEAGUE_TABLE_SCHEMA)
