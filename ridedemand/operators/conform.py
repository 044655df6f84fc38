"""Parse raw string fields into typed rows and validate them against a table's constraints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from ridedemand.functions import fields
from ridedemand.operators.filters import filter_without_pushdown
from ridedemand.schemas import BIGINT, DOUBLE, INT, TIMESTAMP, Table


def validate_rows(
    raw_df: DataFrame,
    table: Table,
    passthrough_cols: Sequence[str] = (),
    source_tz: str = "UTC",
) -> DataFrame:
    """Parse every field of ``raw_df`` and record each row's validation errors in a single pass.

    Columns are matched by name. Missing columns become null, and unknown columns raise an error
    unless listed in ``passthrough_cols``. The result has the passthrough and typed columns,
    ``is_valid``, and two maps keyed by column name: ``raw_fields`` with all the original strings,
    and ``faults`` with an error code per invalid field.
    """
    input_cols = set(raw_df.columns)
    if unknown_cols := input_cols - {*table.columns, *passthrough_cols}:
        raise ValueError(f"{table.name} has no columns {sorted(unknown_cols)}")
    raw_exprs = [
        f"string({name if name in input_cols else 'NULL'}) AS raw_{name}"
        for name in table.columns
    ]

    typed_cols, error_exprs = {}, {}
    for name in table.columns:
        typed_cols[name], error_code = _convert_column(table, name, source_tz)
        blank_error = "'missing'" if name == table.day_column else "NULL"
        error_exprs[name] = (
            f"if({name} IS NULL, if(raw_{name} <> '', '{error_code}', {blank_error}), NULL)"
        )

    raw_fields = {name: f"raw_{name}" for name in table.columns}
    return (
        raw_df.selectExpr(*passthrough_cols, *raw_exprs)
        .withColumns(typed_cols)
        .selectExpr(
            *passthrough_cols,
            *table.columns,
            f"coalesce({', '.join(error_exprs.values())}) IS NULL AS is_valid",
            f"{_map_sql(raw_fields)} AS raw_fields",
            f"map_filter({_map_sql(error_exprs)}, (_name, reason) -> reason IS NOT NULL) AS faults",
        )
    )


def valid_rows(
    raw_df: DataFrame,
    table: Table,
    passthrough_cols: Sequence[str] = (),
    source_tz: str = "UTC",
) -> DataFrame:
    """Return the rows of ``raw_df`` that pass validation, converted to the schema of ``table``."""
    validated_df = validate_rows(raw_df, table, passthrough_cols, source_tz)
    return filter_without_pushdown(validated_df, "is_valid").selectExpr(
        *passthrough_cols, *table.columns
    )


def get_invalid_rows(
    raw_df: DataFrame,
    table: Table,
    passthrough_cols: Sequence[str] = (),
    source_tz: str = "UTC",
) -> DataFrame:
    """Return the rows that fail validation, with their ``raw_fields`` and ``faults``."""
    validated_df = validate_rows(raw_df, table, passthrough_cols, source_tz)
    return validated_df.filter("NOT is_valid").select(
        *passthrough_cols, "raw_fields", "faults"
    )


def conform(raw_df: DataFrame, table: Table, source_tz: str = "UTC") -> DataFrame:
    """Convert all rows to the table schema. The first invalid row fails the job with its errors."""
    raise_error_sql = (
        f"raise_error('invalid row for {table.name}: ' || to_json(faults))"
    )
    validated_df = validate_rows(raw_df, table, source_tz=source_tz)
    return filter_without_pushdown(
        validated_df, f"if(is_valid, true, {raise_error_sql})"
    ).selectExpr(*table.columns)


def _convert_column(table: Table, name: str, source_tz: str) -> tuple[Column, str]:
    """Return a column's typed expression and the error code to report if conversion fails."""
    raw_col = f"raw_{name}"
    data_type = table.types[name]
    if data_type in (BIGINT, INT):
        return fields.parse_integer(raw_col, data_type.simpleString()), "bad_integer"
    if data_type == DOUBLE:
        return fields.parse_double(raw_col), "bad_double"
    if data_type == TIMESTAMP:
        return fields.parse_timestamp(raw_col, source_tz), "bad_timestamp"
    if name in table.json_columns:
        return fields.validate_json(raw_col), "bad_json"
    return fields.validate_text(raw_col, table.max_lengths[name]), "too_long"


def _map_sql(entries: dict[str, str]) -> str:
    return (
        "map(" + ", ".join(f"'{key}', {value}" for key, value in entries.items()) + ")"
    )
