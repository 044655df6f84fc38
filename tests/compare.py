"""Compare results ignoring row order, and run a query's reference SQL in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        return pa.table(conn.sql(sql))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal, ignoring order and floating-point rounding.

    Each side can be a DataFrame, an Arrow table or a list of tuples.
    """
    actual, expected = (
        sorted(side if isinstance(side, list) else collect_rows(side), key=_sort_key)
        for side in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(map(_values_equal, found, wanted)), (
            found,
            wanted,
        )


def assert_matches_sql(result: DataFrame, folder: str, sql: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as the SQL output."""
    actual = result.toArrow()
    expected = run_sql(folder, sql)
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(actual, expected)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sort_key(row: tuple) -> list[str]:
    non_float_keys = [
        f"{value is None}{value}" for value in row if not isinstance(value, float)
    ]
    return non_float_keys + [
        f"{value:.7f}" for value in row if isinstance(value, float)
    ]


def _values_equal(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
