"""Parse JSON documents that contain an array of records or a single record into rows.

Documents are parsed in the scan stage, so bodies are never shuffled.
"""

import re
import secrets
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    get_json_object,
    inline,
    isnull,
    json_tuple,
    lit,
    ltrim,
    raise_error,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Spark casts also accept values such as '75f' and 'NaN', which this pattern rejects.
DECIMAL_PATTERN = r"^\s*+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d{1,3})?\s*+$"
# Sequence of nulls (True) and empty arrays (False) appended to each document. Randomized so input cannot spoof it.
_END_SENTINEL = [secrets.choice([False, True]) for _ in range(48)]


class PathColumn(NamedTuple):
    """A column extracted from each record by a JSON path such as `$.club.name`."""

    name: str
    data_type: DataType | str
    path: str


def is_single_record(body: Column) -> Column:
    """Return whether a document starts with a JSON object rather than an array."""
    return ltrim(body, lit(" \t\r\n")).startswith("{")


def parse_records(body: Column, record_type: DataType, strict: bool = False) -> Column:
    """Parse a document into an array of records. Malformed input returns null, or raises an error if `strict`.

    Spark stops reading after the first JSON value. Parsing `[body, sentinel]` forces it to read the whole
    text, so a body with trailing content after its closing bracket is also treated as malformed.
    """
    is_object = is_single_record(body)
    sentinel_suffix = (
        "".join(",null" if is_null else ",[]" for is_null in _END_SENTINEL) + "]"
    )
    wrapped_json = when(
        is_object, concat(lit("[["), body, lit(f"]{sentinel_suffix}"))
    ).otherwise(concat(lit("["), body, lit(sentinel_suffix)))
    options = {**STRICT_JSON_OPTIONS, "mode": "FAILFAST" if strict else "PERMISSIVE"}

    def extract_records(parsed: Column) -> Column:
        records = get(parsed, 0)
        has_sentinel = transform(parsed, isnull) == F.expr(
            f"array(false, {', '.join(map(str, _END_SENTINEL))})"
        )
        valid_records = when(
            has_sentinel & (~is_object | (array_size(records) == 1)), records
        )
        return (
            valid_records.otherwise(
                raise_error("malformed document: not exactly one JSON value")
            )
            if strict
            else valid_records
        )

    return _evaluate_once(
        from_json(wrapped_json, ArrayType(ArrayType(record_type)), options),
        extract_records,
    )


def parse_raw_records(body: Column) -> Column:
    """Parse a document into an array of JSON strings, one per record, or null if it is malformed."""
    return parse_records(body, StringType())


def explode_json_records(
    documents: DataFrame,
    json_col: str,
    schema: StructType,
    keep: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Explode documents into one row per record. Keys are case-sensitive, and type mismatches become null."""
    return documents.select(*keep, inline(parse_records(col(json_col), schema, strict)))


def json_table(
    documents: DataFrame,
    json_col: str,
    columns: Sequence[PathColumn],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Extract one row per record with lenient casts: as integers, "7" and 7.0 become 7; "n/a" and 7.5 become null.

    If a record has duplicate keys, the last value is used.
    """
    split_paths = [_split_json_path(column.path) for column in columns]
    field_aliases = {
        key: f"_field_{index}" for index, (key, _) in enumerate(split_paths)
    }
    raw_records_df = documents.select(
        *keep, explode(parse_raw_records(col(json_col))).alias("_text")
    )
    fields_df = raw_records_df.select(
        *keep, json_tuple("_text", *field_aliases).alias(*field_aliases.values())
    )
    values = (
        (
            get_json_object(field_aliases[key], f"${subpath}")
            if subpath
            else col(field_aliases[key])
        )
        for key, subpath in split_paths
    )
    return fields_df.select(
        *keep,
        *(
            _try_cast(value, column.data_type).alias(column.name)
            for value, column in zip(values, columns)
        ),
    )


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines records. Unlike whole documents, these files are splittable across tasks at any size."""
    return spark.read.schema(schema).options(**STRICT_JSON_OPTIONS).json(path)


def _split_json_path(path: str) -> tuple[str, str]:
    """Split a JSON path into its top-level key and the remaining subpath."""
    match = re.fullmatch(r"""\$(?:\.([^.[]+)|\[["'](.+?)["']\])(.*)""", path)
    if not match:
        raise ValueError(
            f"a path must start at a key of the record, as in $.name: {path!r}"
        )
    return match[1] or match[2], match[3]


def _try_cast(text: Column, data_type: DataType | str) -> Column:
    data_type = DataType.fromDDL(data_type) if isinstance(data_type, str) else data_type
    if not isinstance(data_type, NumericType):
        return text.try_cast(data_type)
    if isinstance(data_type, IntegralType):
        decimal_value = text.try_cast("decimal(38, 18)")
        integer_value = when(
            text.rlike(DECIMAL_PATTERN) & (decimal_value % 1 == 0),
            decimal_value.try_cast(data_type),
        )
        return coalesce(text.try_cast(data_type), integer_value)
    numeric_value = text.try_cast(data_type)
    return when(
        text.rlike(DECIMAL_PATTERN) & (F.abs(numeric_value) < float("inf")),
        numeric_value,
    )


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Bind an expensive expression to a lambda variable so the optimizer cannot inline it at every reference."""
    return get(transform(array(expr), func), 0)
