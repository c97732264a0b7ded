"""Reference SQL definitions of the queries, for DuckDB.

A query whose result can be specified exactly has a `.sql` file of the same name in its package. The SQL favours
clarity over scalability, and the tests compare the Spark output against it. A `-- uses: a, b` line makes other
definitions available as CTEs.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}

# Function-style macros used in the definitions. Their arguments can't contain commas or parentheses.
_SQL_MACROS = {
    "TIME_MS": r"""CASE WHEN regexp_full_match({0}, '\d{{1,13}}') THEN TRY_CAST({0} AS BIGINT)
        WHEN regexp_full_match({0}, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND {0} >= '0001'
        THEN epoch_ms(TRY_CAST({0} AS TIMESTAMP)) END""",
    "FLOOR_MS": "({0} - ({0} % ({1}) + ({1})) % ({1}))",
    "UTC_DAY": "CAST(make_timestamp(({0}) * 1000) AS DATE)",
    "STAMP": "strftime(make_timestamp(({0}) * 1000), '%Y-%m-%d_%H-%M-%S')",
    # Reject NaN, Infinity and trailing commas, which DuckDB accepts as valid JSON.
    "STRICT_JSON": r"""CASE WHEN json_valid({0}) AND NOT regexp_matches(
        regexp_replace({0}, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}}]') THEN TRY_CAST({0} AS JSON) END""",
    # Return the last value of a duplicate key; DuckDB's built-in lookup returns the first.
    "MEMBER": "json_extract({0}, '$.*')[-list_position(list_reverse(json_keys({0})), {1})]",
    "STRING_OF": "CASE WHEN json_type({0}) = 'VARCHAR' THEN json_extract_string({0}, '$') END",
}


def has_definition(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _FILES


def _expand_macro(call: re.Match) -> str:
    return _SQL_MACROS[call[1]].format(*call[2].split(", "))


def _collect_dependencies(name: str, sql_by_name: dict[str, str]) -> dict[str, str]:
    sql = _FILES[name].read_text(encoding="utf-8")
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            _collect_dependencies(dependency, sql_by_name)
    sql_by_name.setdefault(
        name, re.sub(rf"\b({'|'.join(_SQL_MACROS)})\(([^()]+)\)", _expand_macro, sql)
    )
    return sql_by_name


def render_definition(name: str) -> str:
    """Render a definition as one self-contained SQL statement over views named after the input tables."""
    ctes = ",\n".join(
        f"{table} AS MATERIALIZED (\n{body})"
        for table, body in _collect_dependencies(name, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
