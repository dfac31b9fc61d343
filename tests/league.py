"""A synthetic six-match league, small enough to compute expected results by hand."""

from datetime import datetime, timedelta

SEASON_START = datetime(2025, 8, 1)


def make_feed_row(
    record_id,
    home,
    away,
    ft,
    date="2025-08-16",
    round_label="Matchday 1",
    ht=None,
    competition="north",
    hour=None,
):
    """Build a match feed row. Arrival order follows `record_id` unless `hour` overrides it."""
    received_at = SEASON_START + timedelta(hours=record_id if hour is None else hour)
    return (
        record_id,
        competition,
        received_at,
        round_label,
        date,
        "15:00",
        home,
        away,
        {"ht": ht, "ft": ft},
    )


def make_archive_row(match_id, home, away, home_goals, away_goals):
    """Build an archive row for a match played `match_id` days after the season start."""
    match_date = SEASON_START + timedelta(days=match_id)
    return (
        match_id,
        match_id,
        "2025/2026",
        1,
        match_date,
        home,
        away,
        None,
        None,
        home_goals,
        away_goals,
        None,
    )


def make_document_row(document_id, feed, url, body, hour=None):
    return (
        document_id,
        feed,
        url,
        SEASON_START + timedelta(hours=document_id if hour is None else hour),
        body,
    )


TABLES = {
    "match_feed": [
        make_feed_row(
            1, "Alpha FC", "Beta FC", [2, 0], "2025-08-16", "Matchday 1", ht=[1, 0]
        ),
        make_feed_row(
            2, "gam utd", "Deltas", [3, 1], "2025-08-17", "Matchday 1", ht=[1, 1]
        ),
        make_feed_row(3, "Beta FC", "gam utd", [1, 1], "2025-09-13", "Matchday 2"),
        make_feed_row(
            4, "Deltas", "Alpha FC", [0, 0], "2025-09-13", "Matchday 2", ht=[0, 0]
        ),
        make_feed_row(
            5, "Omega", "Beta FC", [4, 5], "2026-01-03", "Matchday 10", ht=[2, 2]
        ),
        make_feed_row(6, "Alpha FC", "gam utd", None, "2026-05-24", "Final"),
    ],
    "teams": [
        (1, 1, 11, "Alpha", "ALP"),
        (2, 2, 12, "Beta FC", "BET"),
        (3, 3, None, "Gamma United", "GAM"),
        (4, 4, 14, "Delta FC", "DEL"),
    ],
    "team_aliases": [("Gam Utd", "Gamma United"), ("Deltas", "Delta FC")],
}
