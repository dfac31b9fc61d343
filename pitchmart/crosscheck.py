"""Reference queries in plain DuckDB SQL, used to verify the Spark results independently.

Each package keeps its statements in `sql/`, one relation per file, written against views named after the
landed tables. A `-- uses: a, b` header on the first line includes relations from other files as CTEs,
and an `a=c` entry substitutes the file `c` wherever `a` is referenced.
"""

import re
from functools import cache
from pathlib import Path

SQL_LIBRARY_DIR = Path(__file__).parent

# DuckDB computes edit distance in bytes, so each non-ASCII character is first mapped to a control character.
_CONTROL_CHARS_SQL = "array_to_string([chr(code::INT) FOR code IN range(1, 32)], '')"

# Macros that the SQL files can apply to a plain column reference, with their DuckDB expansions.
SQL_MACROS = {
    # Full Unicode uppercasing, and club name normalization.
    "fold": "upper(replace({0}, 'ß', 'SS'))",
    "normalized": "upper(replace(regexp_replace({0}, ' FC$', ''), 'ß', 'SS'))",
    # Parse a date from a string; null if invalid.
    "day_of": (
        r"CAST(try_strptime(regexp_extract({0}, '(?s)^\s*(\d{{4}}-\d\d?-\d\d?)([ T].*|\s*)$', 1)"
        r" || regexp_extract({0}, '^\s*(\d{{4}}(-\d\d?)?)\s*$', 1), ['%Y-%m-%d', '%Y-%m', '%Y']) AS DATE)"
    ),
    # Levenshtein distance in characters. May be null above 2, since 2 character edits take at most 8 byte edits.
    "edits": (
        "(CASE WHEN levenshtein({0}, {1}) <= 8 THEN"
        f" [levenshtein(translate({{0}}, wide, {_CONTROL_CHARS_SQL}), translate({{1}}, wide, {_CONTROL_CHARS_SQL}))"
        " FOR wide IN [regexp_replace({0} || {1}, '[[:ascii:]]', '', 'g')]][1] END)::INT"
    ),
    # Row, null and distinct counts for each column of a relation.
    "column_profile": (
        "(SELECT column_name, n[1] AS row_count, n[1] - n[2] AS null_count, n[3] AS distinct_count"
        " FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM {0})"
        " UNPIVOT (n FOR column_name IN (COLUMNS(*))))"
    ),
}


@cache
def sql_files(root: Path = SQL_LIBRARY_DIR) -> dict[str, Path]:
    """Map each relation name to its SQL file in the packages under `root`."""
    return {path.stem: path for path in root.glob("*/sql/*.sql")}


def build_statement(name: str, root: Path = SQL_LIBRARY_DIR) -> str:
    """Build a self-contained query for a relation. Files under a custom `root` can use the library's relations."""
    paths = sql_files() | sql_files(root)
    overrides: dict[str, str] = {}
    ctes: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        sql = paths[overrides.get(relation, relation)].read_text(encoding="utf-8")
        header = re.match(r"-- uses: (.*)", sql)
        dependencies = (
            [entry.strip().partition("=") for entry in header.group(1).split(",")]
            if header
            else []
        )
        overrides.update(
            {
                dependency: override
                for dependency, _, override in dependencies
                if override
            }
        )
        for dependency, _, _ in dependencies:
            if dependency not in ctes:
                add_cte(dependency)
        ctes[relation] = sql

    add_cte(name)
    cte_sql = ",\n".join(f"{relation} AS (\n{body})" for relation, body in ctes.items())
    macro_pattern = re.compile(rf"\b({'|'.join(SQL_MACROS)})\(([\w., ]+)\)")
    expanded_sql = macro_pattern.sub(
        lambda call: SQL_MACROS[call.group(1)].format(*call.group(2).split(", ")),
        cte_sql,
    )
    return f"WITH {expanded_sql}\nSELECT * FROM {name}"
