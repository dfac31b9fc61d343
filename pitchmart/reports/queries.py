"""Entry points that each build one report from the landed tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pitchmart.model.archive import read_archive_results
from pitchmart.model.fixtures import get_latest_fixtures, read_results
from pitchmart.model.warehouse import Model
from pitchmart.reports import clubs, olap, players, seasons
from pitchmart.sources.landing import read_landed


def round_result_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of played match counts and goals by matchday label and result.

    Subtotals across results are labelled 'ALL_RESULTS', and subtotals across matchdays have a null label.
    Matches without a label are excluded.
    """
    return olap.build_round_result_cube(
        Model.from_landing(spark, data_dir).fact_matches
    )


def points_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total points per team and month, per team, and overall.

    Subtotal rows have nulls in the rolled-up columns and sort before their detail rows.
    """
    return olap.build_points_grouping_sets(
        Model.from_landing(spark, data_dir).fact_team_matches
    )


def points_pivot(
    spark: SparkSession,
    data_dir: str,
    year: int = olap.PIVOT_YEAR,
    months: Sequence[int] = olap.PIVOT_MONTHS,
) -> DataFrame:
    """Return points per team for `year`, pivoted to one column per month in `months`.

    A value is null if the team did not play in that month, and 0 if it played without earning a point.
    """
    return olap.build_points_pivot(
        Model.from_landing(spark, data_dir).fact_team_matches, year, months
    )


def home_away_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's home and away points and goals.

    Rows are labelled 'AWAY_STATS' or 'HOME_STATS' and sorted by label, then by points descending.
    """
    return olap.compute_home_away_split(
        Model.from_landing(spark, data_dir).fact_team_matches
    )


def standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all teams by points and goal difference, with rank, dense rank and row number.

    The table spans all competitions and seasons. Tied teams share `rank_pos` and `dense_rank_pos`,
    while `row_num_pos` breaks ties by name.
    """
    return olap.compute_standings(Model.from_landing(spark, data_dir).fact_team_matches)


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's cumulative points and goals after every match.

    Totals never reset, so a team's last row is consistent with `standings`.
    """
    return olap.compute_running_totals(
        Model.from_landing(spark, data_dir).fact_team_matches
    )


def home_goal_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics of total home goals per resolved team.

    The single row has the mean, quartiles, min, max, standard deviation and variance. Name variants that
    resolve to the same registered name count as one team.
    """
    model = Model.from_landing(spark, data_dir)
    return olap.compute_home_goal_stats(
        olap.compute_home_goals_by_club(model.fact_matches, model.hit_directory)
    )


def points_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for total points per team, in descending order."""
    return olap.points_by_team(Model.from_landing(spark, data_dir).fact_team_matches)


def goals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for goals per calendar month.

    Each goal counts once. Matches with an unparseable date are grouped under a null month.
    """
    return olap.goals_by_month(Model.from_landing(spark, data_dir).fact_matches)


def approx_active_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct team names and pairings per month, per year and overall.

    Distinct counts are not additive across months, so they are estimated from mergeable HyperLogLog sketches.
    Estimates are typically within 1% of the true counts. The match count is exact.
    """
    return olap.estimate_active_teams(Model.from_landing(spark, data_dir).fact_matches)


def season_league_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a league table for every competition and season.

    Fixtures are deduplicated to their latest result. Seasons start on 1 July and are identified by start year.
    """
    return seasons.compute_league_tables(read_results(spark, data_dir)).drop(
        "goal_diff"
    )


def table_after_each_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every team's points and position after each numbered matchday of a season.

    A postponed match counts towards its original matchday, and a team that missed a matchday still has a row
    for it.
    """
    return seasons.compute_tables_by_matchday(read_results(spark, data_dir))


def title_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the teams that can still reach first place in each unfinished season.

    A team qualifies if winning all its remaining fixtures would at least equal the leader's current points.
    """
    return seasons.compute_title_race(
        get_latest_fixtures(read_landed(spark, data_dir, "match_feed"))
    )


def biggest_wins(spark: SparkSession, data_dir: str, places: int = 3) -> DataFrame:
    """Return the top `places` wins by goal margin for every competition and season.

    Ties are broken by highest total goals, then by lowest record ID.
    """
    return seasons.find_biggest_wins(read_results(spark, data_dir), places)


def halftime_fulltime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches by competition, half-time result and full-time result.

    `share` is the fraction of the competition's matches with the same half-time result, so it shows how often
    a lead holds and how often it is overturned.
    """
    return seasons.compute_halftime_fulltime(read_results(spark, data_dir))


def home_advantage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return home advantage and scoring metrics per season and competition, per season, and overall.

    `grain` gives each row's aggregation level. Rates and averages weight all matches equally at every level.
    """
    return seasons.compute_home_advantage(read_results(spark, data_dir))


def resolved_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank clubs after resolving name variants and deduplicating matches.

    Unlike `standings`, this uses each fixture's latest result and maps each name to a single club, choosing
    the smallest ID. An unmatched name is ranked as a separate team.
    """
    return clubs.compute_resolved_standings(
        read_results(spark, data_dir),
        Model.from_landing(spark, data_dir).club_directory,
    )


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time head-to-head record of every pair of clubs that have played each other.

    Results come from the archive and include both venues. `team_a` is the club with the smaller ID.
    """
    return clubs.compute_head_to_head(read_archive_results(spark, data_dir))


def recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's form and rest period before every match.

    Form is the points and goal difference over a team's previous five matches in any competition. The
    current match is excluded, so the columns can be used as forecasting features without target leakage.
    """
    return clubs.compute_recent_form(read_results(spark, data_dir))


def team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each club's longest winning, unbeaten and losing streaks, and its current streak.

    Streaks cover archived home and away matches in kick-off order and continue across seasons.
    """
    return clubs.compute_team_streaks(read_archive_results(spark, data_dir))


def player_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player height and weight statistics by birth year.

    Duplicate rows count once. Averages include only players with both a valid height and a valid weight.
    """
    return players.compute_birth_cohorts(read_landed(spark, data_dir, "players"))


def approx_player_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate height and weight percentiles per birth decade.

    Invalid values are excluded. Each percentile is an observed value with a small rank error.
    """
    return players.compute_quantiles_by_decade(read_landed(spark, data_dir, "players"))


def impute_player_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player records with missing or invalid weights imputed from height.

    Estimates come from a least-squares regression over all valid records, and `imputed` flags the rows
    that use one.
    """
    return players.impute_weights(read_landed(spark, data_dir, "players"))
