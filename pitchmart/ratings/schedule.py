"""Club ratings adjusted for strength of schedule (based on Colley's matrix method, 2002)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from pitchmart.functions.scores import LOSS, WIN
from pitchmart.model.archive import archive_sides
from pitchmart.operators.linear_system import solve
from pitchmart.storage.scratch import checkpoint

WIN_LOSS_COLUMNS = ["played", "won", "lost"]


def compute_schedule_adjusted_ratings(
    archive_results: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Return each club's win-loss record and `rating`, solved to within `tolerance`.

    For every club, (2 + played) * rating - the sum of its opponents' ratings = 2 + (won - lost) / 2.
    Ratings average 1 within each connected component of clubs.
    """
    outcome = col("outcome")
    matchups = checkpoint(
        archive_sides(archive_results)
        .groupBy(col("team_api_id").alias("node"), col("opponent_id").alias("other"))
        .agg(
            count("*").alias("played"),
            count_if(outcome == WIN).alias("won"),
            count_if(outcome == LOSS).alias("lost"),
        )
    )
    club_totals = checkpoint(
        matchups.groupBy("node").agg(
            *(F.sum(name).alias(name) for name in WIN_LOSS_COLUMNS)
        )
    )

    played = col("played").cast("double")
    matrix = matchups.select("node", "other", (-played).alias("weight")).union(
        club_totals.select("node", "node", played + 2)
    )
    # Solve for each rating's offset from 1, which cancels the constant 2 on the right-hand side.
    targets = club_totals.select(
        "node", ((col("won") - col("lost")) / 2).alias("target")
    )
    return club_totals.join(solve(matrix, targets, tolerance), "node").select(
        col("node").alias("team_api_id"),
        *WIN_LOSS_COLUMNS,
        (col("value") + 1).alias("rating")
    )
