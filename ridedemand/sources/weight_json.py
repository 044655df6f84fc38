"""JSON serialization of weights for published documents and the history export."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ridedemand.functions.clock import timestamp_text, utc_date
from ridedemand.functions.geo import finite_or_null
from ridedemand.schemas import (
    DATE,
    DOUBLE,
    EVENT_DATE,
    STRING,
    WEIGHT_TYPES,
    build_schema,
)

_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def convert_if_present(
    df: DataFrame, column: str, convert: Callable[[str], Column]
) -> DataFrame:
    """Replace ``column`` with its converted value if the column exists."""
    return df.withColumn(column, convert(column)) if column in df.columns else df


def weights_to_json(weights: DataFrame) -> DataFrame:
    """Serialize each row to a JSON object in a ``record`` column, keeping null fields."""
    normalized = convert_if_present(
        _nullify_non_finite(weights), "updated_at", timestamp_text
    )
    return normalized.select(
        F.to_json(F.struct("*"), _KEEP_NULLS_OPTIONS).alias("record")
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of the documents in ``folder``, using each file name as ``batch_id``."""
    record_schema = build_schema({**WEIGHT_TYPES, "updated_at": STRING})
    documents = spark.read.schema(
        build_schema({"weights": ArrayType(record_schema)})
    ).json(folder)
    return documents.selectExpr("_metadata.file_name AS batch_id", "inline(weights)")


def write_history_jsonl(history: DataFrame, folder: str) -> None:
    """Export stored weights to a new directory as JSON Lines, partitioned by UTC date.

    The run timestamp is omitted.
    """
    output_df = _nullify_non_finite(history).select(
        *WEIGHT_TYPES, utc_date("created_at").alias(EVENT_DATE)
    )
    writer = output_df.hint("rebalance", EVENT_DATE).write.partitionBy(EVENT_DATE)
    writer.options(**_KEEP_NULLS_OPTIONS).json(folder)


def read_history_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export written by :func:`write_history_jsonl`."""
    schema = build_schema({EVENT_DATE: DATE, **WEIGHT_TYPES})
    return spark.read.schema(schema).json(folder, mode="FAILFAST").select(schema.names)


def _nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null, since JSON cannot represent them."""
    double_columns = [field.name for field in df.schema if field.dataType == DOUBLE]
    return df.withColumns({name: finite_or_null(name) for name in double_columns})
