"""Explicit schemas for all inputs. The library never uses schema inference."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampNTZType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Half-time and full-time goals, each as [home, away].
SCORE = _struct(ht=ArrayType(IntegerType()), ft=ArrayType(IntegerType()))

# Record schemas for the JSON documents.
MATCH_RECORD = _struct(
    round=TEXT, date=TEXT, time=TEXT, team1=TEXT, team2=TEXT, score=SCORE
)
TEAM_RECORD = _struct(
    teamApiId=LONG, teamFifaApiId=LONG, teamLongName=TEXT, teamShortName=TEXT
)
PLAYER_RECORD = _struct(
    playerApiId=LONG,
    playerFifaApiId=LONG,
    playerName=TEXT,
    birthday=TEXT,
    height=DOUBLE,
    weight=DOUBLE,
)
ALIAS_RECORD = _struct(sourceName=TEXT, canonicalName=TEXT)

# Columns shared by each relational table and the staged exports to be loaded into it.
TEAM_FIELDS = dict(
    team_api_id=LONG, team_fifa_api_id=LONG, team_long_name=TEXT, team_short_name=TEXT
)
MATCH_FIELDS = dict(
    match_api_id=LONG,
    season=TEXT,
    stage=LONG,
    match_date=TIMESTAMP,
    home_team_id=LONG,
    away_team_id=LONG,
    home_team=TEXT,
    away_team=TEXT,
    home_team_goal=LONG,
    away_team_goal=LONG,
    result_label=TEXT,
)

MATCH_FEED = _struct(
    record_id=LONG,
    competition=TEXT,
    received_at=TIMESTAMP,
    round_label=TEXT,
    date_text=TEXT,
    time_text=TEXT,
    team1=TEXT,
    team2=TEXT,
    score=SCORE,
)
ADDRESSES = _struct(feed=TEXT, url=TEXT)
FEED_DOCUMENTS = _struct(
    fetch_id=LONG, feed=TEXT, url=TEXT, fetched_at=TIMESTAMP, body=TEXT
)
TEAMS = _struct(id=LONG, **TEAM_FIELDS)
TEAM_ALIASES = _struct(source_name=TEXT, canonical_name=TEXT)
ALIAS_FILES = _struct(file_name=TEXT, file_text=TEXT)
PLAYERS = _struct(
    player_api_id=LONG,
    player_fifa_api_id=LONG,
    player_name=TEXT,
    birthday=TEXT,
    height=DOUBLE,
    weight=DOUBLE,
)
MATCH_ARCHIVE = _struct(id=LONG, **MATCH_FIELDS)
TEAM_LOADS = _struct(load_id=LONG, exported_at=TIMESTAMP, **TEAM_FIELDS)
MATCH_LOADS = _struct(load_id=LONG, exported_at=TIMESTAMP, **MATCH_FIELDS)

LANDED_TABLES = {
    "match_feed": MATCH_FEED,
    "feed_documents": FEED_DOCUMENTS,
    "teams": TEAMS,
    "team_aliases": TEAM_ALIASES,
    "alias_files": ALIAS_FILES,
    "players": PLAYERS,
    "match_archive": MATCH_ARCHIVE,
    "team_loads": TEAM_LOADS,
    "match_loads": MATCH_LOADS,
}
