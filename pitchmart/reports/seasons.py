"""Reports per competition and season, based on the latest version of each fixture."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    asc,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    grouping,
    isnotnull,
    lead,
    row_number,
    sort_array,
    when,
)

from pitchmart.functions.dates import round_number
from pitchmart.functions.scores import DEFAULT_POINTS_RULE, match_result
from pitchmart.model.fixtures import SEASON_KEY, unpivot_fixtures
from pitchmart.operators.joins import lookup_join
from pitchmart.operators.latest import top_per_key
from pitchmart.operators.ranking import with_rank
from pitchmart.operators.sizing import measure
from pitchmart.reports.matchdays import build_matchday_tables
from pitchmart.storage.scratch import checkpoint, spill

RANKING_COLUMNS = ["points", "goal_diff"]
# Seasons with up to this many matches are processed as a single group. n matches produce at most 2 * n**2 rows.
MAX_MATCHES_PER_SEASON_GROUP = 1000


def compute_league_tables(results: DataFrame) -> DataFrame:
    """Compute team records and ranks per competition and season. Ties on points and goal difference share a rank."""
    margin = col("goal_diff")
    team_records_df = (
        unpivot_fixtures(results, *SEASON_KEY)
        .groupBy(*SEASON_KEY, "team_name")
        .agg(
            count("*").alias("played"),
            count_if(margin > 0).alias("won"),
            count_if(margin == 0).alias("drawn"),
            count_if(margin < 0).alias("lost"),
            *(
                F.sum(name).alias(name)
                for name in ("goals_for", "goals_against", *RANKING_COLUMNS)
            ),
        )
    )
    return with_rank(team_records_df, RANKING_COLUMNS, within=SEASON_KEY)


def compute_tables_by_matchday(results: DataFrame) -> DataFrame:
    """Compute each team's points, goal difference and rank after every numbered matchday, including any it missed.

    The output is much larger than the input, so it is built within each season's group to avoid shuffling it.
    Only seasons that are too large for a single group are distributed across tasks and then ranked.
    """
    numbered_df = results.withColumn("own_round", round_number("round_label")).dropna(
        subset=[*SEASON_KEY, "own_round"]
    )
    matches = spill(
        numbered_df.select(
            *SEASON_KEY, "own_round", "home_team", "away_team", "ft_home", "ft_away"
        )
    )
    large_seasons = measure(
        matches.groupBy(*SEASON_KEY)
        .count()
        .where(col("count") > MAX_MATCHES_PER_SEASON_GROUP)
    )
    if not large_seasons.size_bytes:
        return build_matchday_tables(matches)
    joined_df = lookup_join(matches, large_seasons, SEASON_KEY)
    is_large = isnotnull("count")
    return build_matchday_tables(joined_df.where(~is_large)).unionByName(
        _build_matchday_tables_distributed(joined_df.where(is_large))
    )


def _build_matchday_tables_distributed(matches: DataFrame) -> DataFrame:
    """Produce the same output as `build_matchday_tables` for seasons of any size."""
    team_matches_df = unpivot_fixtures(matches, *SEASON_KEY, "own_round")
    round_totals_df = spill(
        team_matches_df.groupBy(*SEASON_KEY, "team_name", "own_round").agg(
            *(F.sum(name).alias(name) for name in RANKING_COLUMNS)
        )
    )
    # The collected array is bounded: it has no more elements than a single team has output rows.
    calendars_df = round_totals_df.groupBy(*SEASON_KEY).agg(
        sort_array(collect_set("own_round")).alias("calendar")
    )

    team_window = Window.partitionBy(*SEASON_KEY, "team_name").orderBy("own_round")
    cumulative_window = team_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals_df = round_totals_df.withColumns(
        {
            **{name: F.sum(name).over(cumulative_window) for name in RANKING_COLUMNS},
            "is_first": row_number().over(team_window) == 1,
            "next_round": lead("own_round").over(team_window),
        }
    )

    # Forward-fill totals until the team plays again. Its first row also fills earlier matchdays with zeros.
    start = when(col("is_first"), 1).otherwise(
        array_position("calendar", col("own_round"))
    )
    stop = coalesce(
        array_position("calendar", col("next_round")), array_size("calendar") + 1
    )
    rounds_to_fill = F.slice("calendar", start.cast("int"), (stop - start).cast("int"))
    filled_df = (
        lookup_join(running_totals_df, calendars_df, SEASON_KEY)
        .withColumn("round_no", explode(rounds_to_fill))
        .select(
            *SEASON_KEY,
            "round_no",
            "team_name",
            *(
                when(col("round_no") < col("own_round"), 0)
                .otherwise(col(name))
                .alias(name)
                for name in RANKING_COLUMNS
            ),
        )
    )
    return with_rank(filled_df, RANKING_COLUMNS, within=[*SEASON_KEY, "round_no"])


def compute_title_race(fixtures: DataFrame) -> DataFrame:
    """For each unfinished season, flag teams that would reach the leader's points by winning all remaining fixtures."""
    team_totals_df = checkpoint(
        unpivot_fixtures(fixtures, *SEASON_KEY, "is_open")
        .groupBy(*SEASON_KEY, "team_name")
        .agg(F.sum("points").alias("points"), count_if("is_open").alias("remaining"))
    )
    season_stats_df = team_totals_df.groupBy(*SEASON_KEY).agg(
        F.max("points").alias("top"), F.sum("remaining").alias("open_sides")
    )
    max_points = col("points") + DEFAULT_POINTS_RULE.win * col("remaining")
    return (
        lookup_join(team_totals_df, season_stats_df, SEASON_KEY)
        .where(col("open_sides") > 0)
        .select(
            *team_totals_df.columns,
            max_points.alias("max_points"),
            (col("top") - col("points")).alias("points_behind"),
            (max_points >= col("top")).alias("can_reach_top"),
        )
    )


def find_biggest_wins(results: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` wins by margin per competition and season. Ties go to most goals, then lowest record ID."""
    wins_df = results.withColumn(
        "margin", F.abs(col("ft_home") - col("ft_away"))
    ).where(col("margin") > 0)
    order_cols = [
        desc("margin"),
        (col("ft_home").cast("long") + col("ft_away")).desc(),
        asc("record_id"),
    ]
    return top_per_key(wins_df, SEASON_KEY, order_cols, top_n, "place").select(
        *SEASON_KEY,
        "place",
        "record_id",
        "match_date",
        "home_team",
        "away_team",
        "ft_home",
        "ft_away",
        "margin",
    )


def compute_halftime_fulltime(results: DataFrame) -> DataFrame:
    """Compute how often each half-time result leads to each full-time result, per competition."""
    result_cols = (
        match_result(f"{period}_home", f"{period}_away").alias(f"{period}_result")
        for period in ("ht", "ft")
    )
    counts_df = (
        results.dropna(subset=["ht_home", "ht_away"])
        .groupBy("competition", *result_cols)
        .agg(count("*").alias("no_matches"))
    )
    halftime_window = Window.partitionBy("competition", "ht_result")
    return counts_df.withColumn(
        "share", col("no_matches") / F.sum("no_matches").over(halftime_window)
    )


def compute_home_advantage(results: DataFrame) -> DataFrame:
    """Roll up home win rate, draw rate and goal averages by season and competition, weighting all matches equally."""
    home_goals = col("ft_home").cast("long")
    away_goals = col("ft_away").cast("long")
    match_metrics = {
        "home_win_rate": (home_goals > away_goals).cast("long"),
        "draw_rate": (home_goals == away_goals).cast("long"),
        "avg_goals": home_goals + away_goals,
        "avg_home_margin": home_goals - away_goals,
    }
    totals_df = results.groupBy("season", "competition").agg(
        count("*").alias("matches"),
        *(F.sum(metric).alias(name) for name, metric in match_metrics.items()),
    )
    grain = when(grouping("season") == 1, "all").when(
        grouping("competition") == 1, "season"
    )
    rollup_df = totals_df.rollup("season", "competition").agg(
        grain.otherwise("competition").alias("grain"),
        F.sum("matches").alias("no_matches"),
        *((F.sum(name) / F.sum("matches")).alias(name) for name in match_metrics),
    )
    return rollup_df.select(
        "grain", "season", "competition", "no_matches", *match_metrics
    )
