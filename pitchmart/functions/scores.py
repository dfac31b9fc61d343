"""Column expressions for match results, league points and home/away unpivoting."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    inline,
    lit,
    named_struct,
    when,
)

# Label values used in fact tables and reports.
HOME_WIN = "Home Win"
DRAW = "Draw"
AWAY_WIN = "Away Win"
WIN, LOSS = "Win", "Loss"
HOME, AWAY = "HOME", "AWAY"
PLAYED, SCHEDULED = "played", "scheduled"


@dataclass(frozen=True)
class PointsRule:
    """League points for each outcome."""

    win: int = 3
    draw: int = 1
    loss: int = 0


DEFAULT_POINTS_RULE = PointsRule()


def match_result(home_goals: str, away_goals: str) -> Column:
    """Return the result from the home team's perspective. A null score on either side counts as a draw."""
    home, away = col(home_goals), col(away_goals)
    return when(home > away, HOME_WIN).when(home < away, AWAY_WIN).otherwise(DRAW)


def team_result() -> Column:
    """Return 'Win', 'Draw' or 'Loss' from `goals_for` and `goals_against`, or null if either is null."""
    return _map_outcome(WIN, DRAW, LOSS)


def team_points(rule: PointsRule = DEFAULT_POINTS_RULE) -> Column:
    """Return league points from `goals_for` and `goals_against`, or 0 if either is null."""
    return _map_outcome(rule.win, rule.draw, rule.loss).otherwise(0)


def goal_difference() -> Column:
    """Return `goals_for` minus `goals_against` as a long."""
    return col("goals_for").cast("long") - col("goals_against")


def explode_home_away(**columns: tuple[Column | str, Column | str]) -> Column:
    """Unpivot a match into two rows in one scan. Each keyword maps an output column to its (home, away) values."""

    def build_side_struct(index: int) -> Column:
        return named_struct(
            *(arg for name, pair in columns.items() for arg in (lit(name), pair[index]))
        )

    return inline(array(build_side_struct(0), build_side_struct(1)))


def score_to_json(goals: str) -> Column:
    """Serialize a goal array as compact JSON, such as `[2,null]`."""
    return concat(
        lit("["), array_join(col(goals).cast("array<string>"), ",", "null"), lit("]")
    )


def _map_outcome(win: int | str, draw: int | str, loss: int | str) -> Column:
    scored = col("goals_for")
    conceded = col("goals_against")
    return (
        when(scored > conceded, win)
        .when(scored == conceded, draw)
        .when(scored < conceded, loss)
    )
