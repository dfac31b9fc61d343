"""The complete warehouse model, built from one set of source records."""

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pitchmart.model import resolution, star
from pitchmart.sources.landing import LandedRecords

STAR_TABLES = [
    "dim_calendar",
    "dim_teams",
    "dim_round",
    "fact_matches",
    "fact_team_matches",
    "agg_team_month",
]


class ModelInputs(NamedTuple):
    """The model's input DataFrames, which follow the JSON record schemas regardless of their source."""

    matches: DataFrame
    teams: DataFrame
    aliases: DataFrame


class Model:
    """The model's tables and their dependencies. Each DataFrame is built lazily on first access."""

    def __init__(self, records: ModelInputs | LandedRecords):
        self.records = records

    @classmethod
    def from_landing(cls, spark: SparkSession, data_dir: str) -> "Model":
        return cls(LandedRecords(spark, data_dir))

    @cached_property
    def dim_calendar(self) -> DataFrame:
        return star.dim_calendar(self.records.matches)

    @cached_property
    def dim_teams(self) -> DataFrame:
        return star.dim_teams(self.records.teams)

    @cached_property
    def dim_round(self) -> DataFrame:
        return star.dim_round(self.records.matches)

    @cached_property
    def fact_matches(self) -> DataFrame:
        return star.fact_matches(self.records.matches)

    @cached_property
    def fact_team_matches(self) -> DataFrame:
        return star.fact_team_matches(self.fact_matches)

    @cached_property
    def agg_team_month(self) -> DataFrame:
        return star.agg_team_month(self.fact_team_matches)

    @cached_property
    def resolved_matches(self) -> DataFrame:
        return resolution.resolve_matches(
            self.fact_matches, self.records.aliases, self.dim_teams
        )

    @cached_property
    def resolved_matches_exact(self) -> DataFrame:
        return resolution.resolve_matches_exact(
            self.records.matches, self.records.aliases, self.records.teams
        )

    @cached_property
    def club_directory(self) -> DataFrame:
        return resolution.club_directory(self.records.aliases, self.dim_teams)

    @cached_property
    def hit_directory(self) -> DataFrame:
        return resolution.hit_directory(self.records.aliases, self.dim_teams)

    def star_tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STAR_TABLES}
