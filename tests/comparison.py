"""Comparing a query's result with that of its DuckDB statement."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_duckdb(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as database:
        for path in Path(data_dir).glob("*.parquet"):
            database.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return database.sql(statement).to_arrow_table()


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    """The same columns, types and rows, in any order of rows and up to floating-point error."""
    assert_same_table(result.toArrow(), run_duckdb(statement, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    for ours, theirs in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_values_match, ours, theirs)), f"{ours} != {theirs}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    exact = [
        (field.name, "ascending")
        for field in table.schema
        if not pa.types.is_floating(field.type)
    ]
    return [tuple(row.values()) for row in table.sort_by(exact).to_pylist()]


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs
