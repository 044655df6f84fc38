"""Enforce the stand table's primary key and length constraints on imports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridedemand.operators.skew import allow_skew_split
from ridedemand.schemas import STANDS

_ATTRIBUTE_COLUMNS = [name for name in STANDS.columns if name != "id"]


def find_key_violations(stands: DataFrame, key: str = "id") -> DataFrame:
    """Return the null or duplicate values of ``key``, each with its ``row_count``."""
    counts = stands.groupBy(key).agg(F.count("*").alias("row_count"))
    return counts.filter(f"row_count > 1 OR {key} IS NULL")


def find_import_key_violations(stands: DataFrame, imports: DataFrame) -> DataFrame:
    """Return the id and ``problem`` of each primary key violation if ``imports`` were appended."""
    combined = stands.selectExpr("id", "true AS is_stored").union(
        imports.selectExpr("id", "false")
    )
    counts = combined.groupBy("id").agg(
        F.expr("count_if(is_stored) AS stored_rows"),
        F.expr("count_if(NOT is_stored) AS imported_rows"),
    )
    problem_expr = (
        "if(id IS NULL, 'null_id', if(imported_rows > 1, 'repeated', 'already_stored'))"
    )
    return counts.filter("id IS NULL OR stored_rows + imported_rows > 1").selectExpr(
        "id", f"{problem_expr} AS problem", "stored_rows", "imported_rows"
    )


def validate_imports(imports: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each imported row, or null if the row is valid.

    All rows with a duplicate id are rejected, since there is no way to tell which is correct.
    """
    length_checks = [
        f"WHEN length({name}) > {limit} THEN '{name}_too_long'"
        for name, limit in STANDS.max_lengths.items()
    ]
    reason_expr = f"""
        CASE WHEN id IS NULL THEN 'null_id' WHEN row_count > 1 THEN 'repeated_id'
        {" ".join(length_checks)} END
    """
    with_counts = imports.join(
        allow_skew_split(find_key_violations(imports)), "id", "left"
    )
    return with_counts.selectExpr(*STANDS.columns, f"{reason_expr} AS reason")


def apply_stand_upserts(stands: DataFrame, imports: DataFrame) -> DataFrame:
    """Upsert the valid imported rows and return all stands, each with the ``action`` taken."""
    attributes_expr = f"struct({', '.join(_ATTRIBUTE_COLUMNS)})"
    stored = stands.selectExpr("id", f"{attributes_expr} AS stored")
    valid_imports = validate_imports(imports).filter("reason IS NULL")
    upserts = valid_imports.selectExpr("id", f"{attributes_expr} AS imported")
    action_expr = """
        CASE WHEN stored IS NULL THEN 'inserted' WHEN imported <> stored THEN 'updated'
        ELSE 'unchanged' END
    """
    merged = stored.join(upserts, "id", "full").selectExpr(
        "id", "coalesce(imported, stored) AS kept", f"{action_expr} AS action"
    )
    return merged.select("id", "kept.*", "action")
