"""Goal and outcome forecasts from attacking and defensive strength (based on Maher's Poisson model, 1982).

A team's expected goals are the home or away mean, multiplied by its attacking strength (`attack`)
and the opponent's defensive weakness (`leak`).
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    log,
    sqrt,
    tanh,
    when,
    xxhash64,
    zeroifnull,
)

from pitchmart.functions.names import normalize
from pitchmart.functions.scores import (
    AWAY_WIN,
    DRAW,
    HOME_WIN,
    explode_home_away,
    match_result,
)
from pitchmart.model.fixtures import is_scored
from pitchmart.operators.joins import lookup_join, repeated_lookup
from pitchmart.operators.sizing import SizedTable, estimate_table_bytes
from pitchmart.storage.scratch import spill, spill_and_measure

HALF_LIFE_DAYS = 3 * 365
# Pseudo-count of goals at average strength, which shrinks teams with few matches toward the average.
PRIOR_GOALS = 8.0
# The first iteration treats all opponents as average, and later ones use the current estimates. Fitting
# stops once no strength would change by more than this, which is far below its sampling error.
CONVERGENCE_TOLERANCE = 0.01
# Damping factor: `attack` and `leak` both correct the same residual, so full steps would oscillate.
STEP_SIZE = 0.85
MAX_REFITS = 1000
# Each broadcast is collected on the driver first, so strengths are broadcast only if this many copies fit in total.
EXPECTED_ITERATIONS = 20
MIN_GOALS = 0.01
MIN_PROBABILITY = 0.001
OUTCOMES = {"p_home": HOME_WIN, "p_draw": DRAW, "p_away": AWAY_WIN}


@dataclass(frozen=True)
class GoalModel:
    """Fitted strengths per normalized team name, plus the training averages used as a baseline."""

    strengths: SizedTable
    home_mean: float
    away_mean: float
    result_shares: dict[str, float]

    @classmethod
    def fit(cls, fixtures: DataFrame, before: date) -> "GoalModel":
        """Fit the model on scored fixtures dated earlier than `before`, weighted with exponential time decay."""
        weight = F.pow(0.5, datediff(lit(before), "match_date") / HALF_LIFE_DAYS)
        aggregations = {
            "matches": count("*"),
            "home_goals": F.sum("ft_home"),
            "away_goals": F.sum("ft_away"),
            **{
                name: count_if(match_result("ft_home", "ft_away") == label)
                for name, label in OUTCOMES.items()
            },
        }
        pairings = (
            fixtures.where(is_scored() & (col("match_date") < before))
            .groupBy(
                normalize("home_team").alias("home"),
                normalize("away_team").alias("away"),
            )
            .agg(
                F.sum(weight).alias("weight"),
                *(
                    F.sum(weight * col(goals_col)).alias(goals_col)
                    for goals_col in ("ft_home", "ft_away")
                ),
                *(agg_expr.alias(name) for name, agg_expr in aggregations.items()),
            )
        )
        pairings, totals = spill_and_measure(
            pairings, **{name: F.sum(name) for name in aggregations}
        )
        if not totals["matches"]:
            totals = {
                "matches": 3,
                "home_goals": 3,
                "away_goals": 3,
                **dict.fromkeys(OUTCOMES, 1),
            }
        home_mean, away_mean = (
            max(totals[goals_col] / totals["matches"], MIN_GOALS)
            for goals_col in ("home_goals", "away_goals")
        )

        strengths = _fit_strengths(pairings, home_mean, away_mean)
        return cls(
            strengths,
            home_mean,
            away_mean,
            {name: totals[name] / totals["matches"] for name in OUTCOMES},
        )

    def with_expected_goals(self, fixtures: DataFrame) -> DataFrame:
        """Add `expected_home` and `expected_away`. Unseen teams default to average strength."""
        enriched = _with_strengths(
            fixtures, self.strengths, normalize("home_team"), normalize("away_team")
        )
        return enriched.select(
            *fixtures.columns,
            (self.home_mean * col("home_attack") * col("away_leak")).alias(
                "expected_home"
            ),
            (self.away_mean * col("away_attack") * col("home_leak")).alias(
                "expected_away"
            ),
        )

    def with_probabilities(self, fixtures: DataFrame) -> DataFrame:
        """Add `p_home`, `p_draw` and `p_away`, which are positive and sum to 1.

        The goal margin is modeled as a logistic distribution with the mean and variance of the difference
        between two independent Poisson counts. A margin within half a goal of zero is a draw.
        """
        expected_home, expected_away = (
            col(f"expected_{side}") for side in ("home", "away")
        )
        scale = sqrt(3 * (expected_home + expected_away)) / math.pi

        def probability_above(margin: float) -> Column:
            return (1 + tanh((expected_home - expected_away - margin) / scale / 2)) / 2

        probabilities = [
            probability_above(0.5),
            probability_above(-0.5) - probability_above(0.5),
            1 - probability_above(-0.5),
        ]
        smoothed = (
            MIN_PROBABILITY + (1 - len(probabilities) * MIN_PROBABILITY) * probability
            for probability in probabilities
        )
        probability_columns = (
            probability.alias(name)
            for name, probability in zip(OUTCOMES, smoothed, strict=True)
        )
        return self.with_expected_goals(fixtures).select(
            *fixtures.columns, *probability_columns
        )

    def squared_errors(self, forecasts: DataFrame) -> DataFrame:
        """Return one row with the per-side MSE on scored fixtures, for the model and the mean-goals baseline."""

        def mean_squared_error(
            expected_home: Column | float, expected_away: Column | float
        ) -> Column:
            return avg(
                (
                    (col("ft_home") - expected_home) ** 2
                    + (col("ft_away") - expected_away) ** 2
                )
                / 2
            )

        return forecasts.where(is_scored()).agg(
            count("*").alias("matches"),
            mean_squared_error(col("expected_home"), col("expected_away")).alias(
                "model_squared_error"
            ),
            mean_squared_error(self.home_mean, self.away_mean).alias(
                "baseline_squared_error"
            ),
        )

    def log_losses(self, predictions: DataFrame) -> DataFrame:
        """Return one row with the mean log loss on `result`, for the model and the training-frequency baseline."""

        def mean_log_loss(probabilities: dict[str, Column | float]) -> Column:
            result_probability = coalesce(
                *(
                    when(col("result") == label, probabilities[name])
                    for name, label in OUTCOMES.items()
                )
            )
            return avg(coalesce(-log(result_probability), lit(float("inf"))))

        return predictions.agg(
            count("*").alias("matches"),
            mean_log_loss({name: col(name) for name in OUTCOMES}).alias(
                "model_log_loss"
            ),
            mean_log_loss(self.result_shares).alias("baseline_log_loss"),
        )


def _with_strengths(
    df: DataFrame, strengths: SizedTable, home_key: Column, away_key: Column
) -> DataFrame:
    default_strengths = {
        f"{side}_{name}": 1.0
        for side in ("home", "away")
        for name in ("attack", "leak")
    }
    return lookup_join(
        df, strengths, ["team"], {"home_": [home_key], "away_": [away_key]}
    ).fillna(default_strengths)


def _fit_strengths(
    pairings: DataFrame, home_mean: float, away_mean: float
) -> SizedTable:
    """Iterate until the strengths converge. Matchups are materialized once, keyed by 64-bit hashes of the team names."""
    home_baseline, away_baseline = (
        mean * col("weight") for mean in (home_mean, away_mean)
    )
    sides = pairings.select(
        explode_home_away(
            team=("home", "away"),
            opponent=("away", "home"),
            scored=("ft_home", "ft_away"),
            conceded=("ft_away", "ft_home"),
            par_scored=(home_baseline, away_baseline),
            par_conceded=(away_baseline, home_baseline),
        )
    )
    by_matchup = sides.groupBy(
        *(xxhash64(name).alias(f"{name}_key") for name in ("team", "opponent"))
    )
    matchups = spill(
        by_matchup.agg(
            *(F.sum(name).alias(name) for name in ("par_scored", "par_conceded"))
        )
    )
    teams = sides.groupBy("team").agg(
        *(F.sum(name).alias(name) for name in ("scored", "conceded"))
    )
    teams = teams.withColumns({"attack": lit(1.0), "leak": lit(1.0)})
    strength_columns = ["team", "attack", "leak"]
    teams, initial_metrics = spill_and_measure(
        teams, size=estimate_table_bytes(teams.select(*strength_columns))
    )

    # Reselect the join strategy if convergence is slower than expected, to keep the total broadcast size within the limit.
    iterations = iter(range(MAX_REFITS))
    for iteration_budget in (EXPECTED_ITERATIONS, MAX_REFITS):
        with repeated_lookup(
            matchups, "opponent_key", iteration_budget * initial_metrics["size"]
        ) as join_matchups:
            for _ in islice(iterations, iteration_budget):
                teams, metrics = spill_and_measure(
                    _update_strengths(teams, join_matchups),
                    moved=zeroifnull(F.max("moved")),
                )
                if metrics["moved"] <= CONVERGENCE_TOLERANCE:
                    return SizedTable(
                        teams.select(*strength_columns), initial_metrics["size"]
                    )
    raise ArithmeticError(f"the strengths have not settled after {MAX_REFITS} refits")


def _update_strengths(
    teams: DataFrame, join_matchups: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Step each team's strengths toward its goals scored and conceded relative to an average team with the same opponents."""
    matchups = join_matchups(
        teams.select(xxhash64("team").alias("opponent_key"), "attack", "leak")
    )
    baselines = matchups.groupBy("team_key").agg(
        F.sum(col("par_scored") * col("leak")).alias("par_scored"),
        F.sum(col("par_conceded") * col("attack")).alias("par_conceded"),
    )

    def ratio_to_baseline(goals_col: str) -> Column:
        return (col(goals_col) + PRIOR_GOALS) / (col(f"par_{goals_col}") + PRIOR_GOALS)

    deltas = {
        "attack": ratio_to_baseline("scored") - col("attack"),
        "leak": ratio_to_baseline("conceded") - col("leak"),
    }
    updated_strengths = (
        (col(name) + STEP_SIZE * delta).alias(name) for name, delta in deltas.items()
    )
    return teams.join(
        baselines.hint("merge"), xxhash64("team") == col("team_key")
    ).select(
        "team",
        "scored",
        "conceded",
        *updated_strengths,
        greatest(*map(F.abs, deltas.values())).alias("moved"),
    )
