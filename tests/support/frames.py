"""Helpers for building small DataFrames and directory trees, and for comparing results."""

import math
from datetime import UTC, datetime

import duckdb

from tallyglot.sources.tables import SCHEMAS

LINES_SCHEMA = "lang string, book_id bigint, line_no bigint, text string"
TOTALS_SCHEMA = "lang string, word string, n bigint"
BOOK_COUNTS_SCHEMA = "lang string, book_id bigint, word string, n bigint"

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER"}


def collect_sorted_rows(df):
    """Collect the rows as sorted tuples, with timestamps converted to UTC."""
    return _normalize_and_sort_rows(df.collect(), lambda ts: ts.astimezone(UTC))


def write_files(root, contents):
    for name, content in contents.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())


def read_report_lines(folder):
    """Read a report's lines from its part files in file name order."""
    part_files = sorted(folder.glob("part-*"))
    return [
        line
        for part_file in part_files
        for line in part_file.read_text("utf-8").splitlines()
    ]


def assert_matches_sql(schema, rows, sql, data_dir):
    """Assert that column names, column types and sorted ``rows`` match a DuckDB query's result."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        relation = conn.sql(sql)
        expected_columns = list(zip(relation.columns, map(str, relation.types)))
        expected = _normalize_and_sort_rows(
            relation.fetchall(), lambda ts: ts.replace(tzinfo=UTC)
        )
    assert [
        (field.name, _to_duckdb_type(field.dataType)) for field in schema
    ] == expected_columns
    for row, expected_row in zip(rows, expected):
        assert all(
            map(_values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(rows) == len(expected)


def _normalize_and_sort_rows(rows, to_utc):
    normalized_rows = [
        tuple(to_utc(v) if isinstance(v, datetime) else v for v in row) for row in rows
    ]
    return sorted(normalized_rows, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value):
    return () if value is None or isinstance(value, float) else (value,)


def _values_match(value, expected):
    if isinstance(value, float) and isinstance(expected, float):
        return math.isclose(value, expected, rel_tol=1e-9, abs_tol=1e-9)
    return value == expected


def _to_duckdb_type(data_type):
    if data_type.typeName() == "array":
        return f"{_to_duckdb_type(data_type.elementType)}[]"
    return _DUCKDB_TYPES.get(data_type.simpleString(), data_type.simpleString().upper())
