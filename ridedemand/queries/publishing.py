"""Queries that publish or export weights as JSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedemand.plans.weights import get_latest_weights, get_latest_run
from ridedemand.queries.inputs import get_api_headers, read_table
from ridedemand.queries.sql_parts import finite_sql, utc_date_sql
from ridedemand.runtime import new_scratch_path
from ridedemand.schemas import HISTORY
from ridedemand.sources import receiver, weight_json

RECEIVER_URL_SETTING = "spark.ridedemand.receiver.url"


def create_stub_receiver(spark: SparkSession) -> receiver.Receiver:
    """Create a stub for the relocation service that writes to a new scratch folder."""
    output_path = new_scratch_path(spark, "receiver")
    return receiver.create_folder_receiver(
        spark, output_path, headers=get_api_headers(spark)
    )


def publish_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the latest run as one document to a stub receiver, and return the received records.

    The request uses the session's API key and a 10-second timeout. Timeouts, connection errors and
    error statuses are retried three times, 10 minutes apart. An empty run is an error.
    """
    stub_receiver = create_stub_receiver(spark)
    receiver.publish_weights(
        get_latest_run(read_table(spark, folder, HISTORY)), stub_receiver
    )
    return weight_json.read_documents(spark, stub_receiver.url).drop("batch_id")


PUBLISH_WEIGHTS_SQL = f"""
SELECT stand_id, time_zone, day_of_week, {finite_sql("weight", "latitude", "longitude")},
    strftime(timezone('UTC', created_at), '%Y-%m-%d %H:%M:%S.%f') AS updated_at
FROM stand_weight_history QUALIFY created_at = max(created_at) OVER ()
"""


def publish_weight_batches(
    spark: SparkSession, folder: str, batch_size: int = 500
) -> DataFrame:
    """Publish each cell's latest weight in bounded batches, and return each batch's records."""
    stub_receiver = create_stub_receiver(spark)
    weights = get_latest_weights(read_table(spark, folder, HISTORY))
    receiver.publish_weights(weights, stub_receiver, batch_size)
    return weight_json.read_documents(spark, stub_receiver.url)


def publish_to_live_receiver(spark: SparkSession, folder: str) -> DataFrame:
    """Post the latest run to the receiver in the session config, and return the delivery attempts.

    If ``spark.ridedemand.receiver.url`` is unset, the document is only written to a folder and the
    outcome is 'dry_run'.
    """
    url = spark.conf.get(RECEIVER_URL_SETTING, None)
    target = (
        receiver.Receiver(url, get_api_headers(spark))
        if url
        else create_stub_receiver(spark)
    )
    delivery = receiver.publish_weights(
        get_latest_run(read_table(spark, folder, HISTORY)), target
    )
    return delivery.attempts.select(
        "attempt",
        "outcome" if url else F.lit("dry_run").alias("outcome"),
        "detail",
        F.lit(delivery.row_count).cast("bigint").alias("row_count"),
        F.lit(bool(url)).alias("is_live"),
    )


def export_weight_history(spark: SparkSession, folder: str) -> DataFrame:
    """Export all stored weights as JSON Lines partitioned by day, and read them back."""
    output_path = new_scratch_path(spark, "weight-export")
    weight_json.write_history_jsonl(read_table(spark, folder, HISTORY), output_path)
    return weight_json.read_history_jsonl(spark, output_path)


EXPORT_WEIGHT_HISTORY_SQL = f"""
SELECT {utc_date_sql("created_at")} AS event_date, stand_id, time_zone, day_of_week,
    {finite_sql("weight", "latitude", "longitude")}
FROM stand_weight_history
"""
