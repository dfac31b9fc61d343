"""Landing tables in which nearly every row is an edge case. All content, including corrupted text, is synthetic."""

import json
import random
from datetime import datetime, timedelta

from pitchmart import schemas

HOT_TEAM = "Hub Academy"
NAMES = [
    *(None, "", " ", " FC", "TBD", "null"),
    *("Ash", "ash", "Ash FC", "Ash fc", "ASH FC", "Ash FC FC", "FC Ash", "Ash ", "Ahs"),
    *(
        "Straße",
        "STRASSE",
        "Straße FC",
        "Éze",
        "Eze",
        "Elm 😀",
        "Elm ～",
        'Oak, "Old"',
        "Yew\\Town",
    ),
    *(
        "Birch Rovers",
        "Birch Rvoers",
        "Brich Rovers",
        "x" * 150,
        "x" * 151,
        "😀" * 100,
        "é" * 101,
    ),
]
DATES = [
    *(None, "", "TBC", "16.08.2025", "2025-02-30", "2025-08-16x", "2025", "2025-9"),
    *(
        "2025-08-16",
        " 2025-08-16\t",
        "2025-8-16",
        "2025-08-16T23:30:00-05:00",
        "2025-08-17 later",
    ),
    *(
        "2025-06-30",
        "2025-07-01",
        "2025-08-30",
        "2025-08-31",
        "2025-09-07",
        "2025-12-31",
        "2026-01-01",
        "2024-02-29",
    ),
]
LABELS = [
    *(None, "", "Final"),
    *(
        "Matchday 1",
        "matchday 1",
        "Matchday 2",
        "Matchday 10",
        "Week 007, group 1",
        "-3",
        "9" * 11,
    ),
]
GOALS = [None, [], [2], [2, None], [None, 1], [None, None], [-1, 0], [1, 1, 7]]
BIRTHDAYS = [
    None,
    "unknown",
    "17/05/1994",
    "1900-01-01 00:00:00",
    "1994-05-17",
    "1994-05-17 00:00:00",
    "2000-01-01",
]
CLUB_IDS = [None, -4, 0, 7, 14, 21, 5_000_000_000, 2**53 + 1]
BROKEN_BODIES = [
    None,
    "",
    " \n",
    "[]",
    "{}",
    "null",
    "7",
    "<html>Busy</html>",
    '[{"round": "cut',
    '[{"a": 1}] more',
]


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    pick = rng.choice

    def make_team_name():
        return HOT_TEAM if rng.random() < 1 / 3 else pick(NAMES)

    def make_goals():
        return (
            pick(GOALS) if rng.random() < 0.3 else [rng.randrange(4), rng.randrange(3)]
        )

    def make_score():
        return None if rng.random() < 0.1 else {"ht": make_goals(), "ft": make_goals()}

    def make_timestamp():
        return datetime(2025, 9, 7) + timedelta(
            days=pick([-22, -21, -20, 0, 37, 38, 200]), minutes=pick([0, 30, 1439])
        )

    def make_team_values():
        short_names = [None, "", "ASH", "y" * 50, "y" * 51]
        return (
            pick(CLUB_IDS + list(range(100, 110))),
            pick(CLUB_IDS),
            make_team_name(),
            pick(short_names),
        )

    def make_match_values():
        return (
            *(
                pick([None, 1, 1, rng.randrange(120)]),
                pick([None, "2025/2026", "s" * 20, "s" * 21]),
                pick([None, 1]),
            ),
            *(
                pick([None, datetime(2025, 8, 16, 15), make_timestamp()]),
                pick(CLUB_IDS),
                pick([7, *CLUB_IDS]),
                make_team_name(),
                make_team_name(),
            ),
            *(
                pick([None, -1, 0, 1, 1, 2]),
                pick([None, 0, 1, 2]),
                pick([None, "Draw", "Home Win", "H", "r" * 21]),
            ),
        )

    def make_player_values():
        height = pick([None, 0.0, 1.8, 120.0, 175.5, 230.0])
        weight = pick([None, 39.9, 40.0, 72.25, 130.0, 176.0])
        return (
            pick([None, *range(25)]),
            pick(CLUB_IDS),
            pick(NAMES),
            pick([*BIRTHDAYS, "b" * 51]),
            height,
            weight,
        )

    fixtures = [
        (
            pick(["north", "north", "south", ""]),
            pick(DATES),
            make_team_name(),
            make_team_name(),
        )
        for _ in range(260)
    ]
    feed_rows = []
    for record_id in rng.sample(range(-5, 2000), 400):
        competition, date, home, away = pick(fixtures)
        feed_rows.append(
            (
                record_id,
                competition,
                make_timestamp(),
                pick(LABELS),
                date,
                pick([None, "", "15:00"]),
                home,
                away,
                make_score(),
            )
        )
    feed_rows += rng.sample(feed_rows, 30) + [feed_rows[0]] * 100
    rng.shuffle(feed_rows)

    record_factories = {
        "matches": (
            schemas.MATCH_RECORD.names,
            lambda: (
                *pick(feed_rows[:40])[3:8],
                pick([make_score(), make_score(), [0, 0], {}]),
            ),
        ),
        "teams": (schemas.TEAM_RECORD.names, make_team_values),
        "players": (schemas.PLAYER_RECORD.names, make_player_values),
        "aliases": (schemas.ALIAS_RECORD.names, lambda: (pick(NAMES), pick(NAMES))),
        "teams_snake": (list(schemas.TEAM_FIELDS), make_team_values),
        "players_snake": (schemas.PLAYERS.names, make_player_values),
        "weather": (["wind"], lambda: [3]),
    }

    def make_record_with_schema_drift(feed_type):
        keys, make_values = record_factories[feed_type]
        fields = dict(zip(keys, make_values()))
        key = pick(keys)
        if rng.random() < 0.4:
            value = fields.pop(key)
            drift_variants = [
                {},
                {key.upper(): value},
                {key: "7"},
                {key: "n/a"},
                {key: 12},
                {key: value, "x": [{}]},
            ]
            fields.update(pick(drift_variants))
        return fields

    def make_body(feed_type):
        if rng.random() < 0.25:
            return pick(BROKEN_BODIES)
        records = [
            make_record_with_schema_drift(feed_type)
            for _ in range(rng.randrange(1, 12))
        ]
        payload = pick([records, records + records[:2], records, records[0]])
        return pick(["", "\n "]) + json.dumps(
            payload, ensure_ascii=pick([True, False]), indent=pick([None, 1])
        )

    def make_csv_line():
        values = [pick(NAMES) or "" for _ in range(pick([0, 1, 2, 2, 2, 3]))]
        quoted = ['"' + value.replace('"', '""') + '"' for value in values]
        return ",".join(
            q if '"' in v or v == " " or rng.random() < 0.3 else v
            for v, q in zip(values, quoted)
        )

    def make_csv_file():
        line_ending = pick(["\n", "\r\n"])
        header = pick(["source_name,canonical_name", "﻿Alias,Club", ""])
        return line_ending.join(
            [header, *(make_csv_line() for _ in range(rng.randrange(8)))]
        ) + pick(["", line_ending])

    feed_types = rng.choices(["matches", "matches", *record_factories], k=110)
    registered_club_ids = [*CLUB_IDS[1:], 100, 101, *range(200, 212)]
    players = [make_player_values() for _ in range(90)] + [
        (1, 1, "Ash", "1994-05-17", float("nan"), float("nan"))
    ]
    return {
        "match_feed": feed_rows,
        "feed_documents": [
            (
                i,
                feed_type,
                f"{feed_type}/{rng.randrange(6)}",
                make_timestamp(),
                make_body(feed_type),
            )
            for i, feed_type in enumerate(feed_types)
        ],
        "teams": [
            (3 * i + 1, club_id, pick(CLUB_IDS), pick([HOT_TEAM, *NAMES]), None)
            for i, club_id in enumerate(registered_club_ids)
        ],
        "team_aliases": [(pick(NAMES), pick([None, *NAMES])) for _ in range(16)]
        + [("ash fc", None)] * 2,
        "alias_files": [(f"{i}.csv", make_csv_file()) for i in range(8)]
        + [("empty.csv", "")],
        "players": players + players[:10],
        "match_archive": [(2 * i - 9, *make_match_values()) for i in range(250)],
        "team_loads": [(i, make_timestamp(), *make_team_values()) for i in range(120)],
        "match_loads": [
            (i, make_timestamp(), *make_match_values()) for i in range(150)
        ],
    }
