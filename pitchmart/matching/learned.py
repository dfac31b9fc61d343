"""A name matcher, trained on the alias list, that maps new spellings to registered clubs.

Candidates are generated from blocking keys (the `clue` column) shared by a source name and a
registered name: all words, a single word, a word plus a prefix of the next, word prefixes, or a
typo variant of a word. A logistic regression estimates the probability that a key yields the
correct club from its type, its coverage of the source name and the number of clubs that share it.
A club's score is that of its best key. Clubs sharing a key get the same score from it and ties go
to the smallest id, so joining one row per key is enough to find the best match among all clubs.
"""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    asc,
    col,
    concat,
    count,
    desc,
    exp,
    explode,
    flatten,
    get,
    length,
    lit,
    log,
    map_from_arrays,
    overlay,
    sequence,
    sort_array,
    split,
    substring,
    transform,
    upper,
    when,
)

from pitchmart.functions.names import normalize
from pitchmart.operators.joins import lookup_join
from pitchmart.operators.latest import top_per_key
from pitchmart.operators.sizing import SizedTable, measure, repartition_for_growth
from pitchmart.storage.scratch import checkpoint

BLOCKING_KEY_TYPES = [
    "all_words",
    "word",
    "abbreviation",
    "word_starts",
    "typo",
    "none",
]
# Stop words that are optional in a club's name and do not affect its identity.
LEGAL_FORMS = ["AFC", "CF", "FC", "SC"]
ABBREVIATION_LENGTH = 3
TYPO_MIN_LENGTH = 5
TYPICAL_KEYS_PER_NAME = 30


@dataclass(frozen=True)
class NameMatcher:
    """A fitted model and an index of registered clubs by blocking key."""

    weights: list[float]
    intercept: float
    register: SizedTable

    @classmethod
    def fit(cls, examples: DataFrame, teams: DataFrame) -> "NameMatcher":
        """Train a matcher against `teams` on examples of `source_key` labelled with `true_team_api_id`."""
        clubs = teams.select(
            col("teamApiId").alias("club"), upper("teamLongName").alias("name")
        )
        clubs_by_key = _with_blocking_keys(clubs, "name").groupBy("kind", "clue")
        club_index = measure(
            clubs_by_key.agg(count("*").alias("clubs"), F.min("club").alias("club"))
        )

        is_correct = (col("club") == col("true_team_api_id")).cast("double")
        label_counts = (
            _generate_candidates(examples, club_index)
            .groupBy("traits", is_correct.alias("label"))
            .count()
        )
        weighted_examples = label_counts.union(_build_seed_examples(teams.sparkSession))
        train_df = checkpoint(
            weighted_examples.withColumn("features", array_to_vector(col("traits")))
        )
        model = GeneralizedLinearRegression(
            family="binomial", weightCol="count", regParam=0.01
        ).fit(train_df)
        return cls(model.coefficients.toArray().tolist(), model.intercept, club_index)

    def predict(self, sources: DataFrame) -> DataFrame:
        """Add `predicted_team_api_id` and `confidence` columns. `source_key` must be unique in `sources`."""
        log_odds = self.intercept + sum(
            weight * col("traits")[index] for index, weight in enumerate(self.weights)
        )
        scored = _generate_candidates(sources, self.register).select(
            *sources.columns,
            col("club").alias("predicted_team_api_id"),
            (1 / (1 + exp(-log_odds))).alias("confidence"),
        )
        order_by = [desc("confidence"), asc("predicted_team_api_id")]
        return top_per_key(scored, ["source_key"], order_by)


def label_alias_sources(aliases: DataFrame, teams: DataFrame) -> DataFrame:
    """Return upper-cased alias sources whose targets match exactly one registered club, labelled with its id."""
    targets = aliases.select(
        upper("sourceName").alias("source_key"),
        normalize("canonicalName").alias("target"),
    )
    clubs = teams.groupBy(normalize("teamLongName").alias("target")).agg(
        count("*").alias("clubs"), F.min("teamApiId").alias("club")
    )
    return (
        lookup_join(targets.dropna().distinct(), clubs, ["target"])
        .groupBy("source_key")
        .agg(F.sum("clubs").alias("clubs"), F.min("club").alias("true_team_api_id"))
        .where(col("clubs") == 1)
        .drop("clubs")
    )


def _generate_candidates(sources: DataFrame, club_index: SizedTable) -> DataFrame:
    """Return one row per source and matching blocking key, with the candidate `club` and its features in `traits`."""
    joined = lookup_join(
        _with_blocking_keys(sources, "source_key"), club_index, ["kind", "clue"]
    )
    coverage = F.round(length("clue") / (length("source_key") + 1), 2)
    return joined.dropna(subset="club").withColumn(
        "traits", _build_features(col("kind"), coverage, col("clubs"))
    )


def _build_features(key_type: Column, coverage: Column, num_clubs: Column) -> Column:
    """Build a blocking key's features from its one-hot encoded type, source name coverage and club count."""
    return array(
        *((key_type == name).cast("double") for name in BLOCKING_KEY_TYPES),
        coverage,
        1 / num_clubs,
        log(num_clubs),
    )


def _build_seed_examples(spark: SparkSession) -> DataFrame:
    """Build one positive and one negative example so that even an empty alias list yields a usable model.

    The positive key has full coverage and is unique to one club. The negative key has zero coverage and is shared.
    """
    label = col("id").cast("double")
    num_clubs = when(label == 1, 1).otherwise(3)
    return spark.range(0, 2, 1, 1).select(
        _build_features(lit(""), label, num_clubs), label, lit(1)
    )


def _with_blocking_keys(df: DataFrame, name_col: str) -> DataFrame:
    """Explode each name into its distinct (`kind`, `clue`) blocking keys. An empty fallback key guarantees a match."""
    words = col("_words")

    def build_abbreviations(word: Column, index: Column) -> Column:
        lengths = range(1, ABBREVIATION_LENGTH + 1)
        return array(
            *(
                concat(word, lit(" "), substring(get(words, index + 1), 1, n))
                for n in lengths
            )
        )

    def extract_prefix(word: Column, index: Column) -> Column:
        return substring(word, 1, when(index == 0, ABBREVIATION_LENGTH).otherwise(1))

    def build_typo_variants(word: Column) -> Column:
        return transform(
            sequence(lit(1), length(word) + 1),
            lambda pos: overlay(word, lit(""), pos, 1),
        )

    key_exprs = {
        "all_words": array(array_join(sort_array(words), " ")),
        "word": words,
        "abbreviation": flatten(transform(words, build_abbreviations)),
        "word_starts": array(array_join(transform(words, extract_prefix), " ")),
        "typo": flatten(
            transform(
                F.filter(words, lambda word: length(word) >= TYPO_MIN_LENGTH),
                build_typo_variants,
            )
        ),
        "none": array(lit("")),
    }
    keys_by_type = map_from_arrays(
        lit(BLOCKING_KEY_TYPES),
        array(
            *(array_distinct(key_exprs[key_type]) for key_type in BLOCKING_KEY_TYPES)
        ),
    )
    return (
        repartition_for_growth(df, TYPICAL_KEYS_PER_NAME)
        .withColumn(
            "_words",
            array_except(split(name_col, r"[^\p{L}\p{N}]+"), lit(["", *LEGAL_FORMS])),
        )
        .select(*df.columns, explode(keys_by_type).alias("kind", "clues"))
        .select(*df.columns, "kind", explode("clues").alias("clue"))
        .dropna(subset="clue")
    )
