"""Run streaming queries that write to the store, and replay stored rows as a stream."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedemand.runtime import new_scratch_path
from ridedemand.sources import files

_AQE_SETTING = "spark.sql.adaptive.enabled"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger for a streaming query.

    By default the query processes all available data and returns. With an ``interval`` such as
    '1 minute' it runs until it is stopped.
    """

    checkpoint: str
    interval: str | None = None

    def write(
        self,
        stream: DataFrame,
        sink: Callable[[DataFrame, str], None],
        large_state: bool = False,
    ) -> None:
        """Pass each micro-batch of new or updated rows to ``sink``, with a load id for its writes.

        A batch that is retried after a restart has the same load id. With ``large_state``, state
        is kept in RocksDB instead of on the heap, unless the session is configured otherwise.
        """
        spark = stream.sparkSession

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            # Stateful streaming disables AQE, but the sink is an ordinary batch job that needs
            # it to split skewed partitions and to avoid writing many small files.
            with _override_conf(
                batch.sparkSession, {_AQE_SETTING: spark.conf.get(_AQE_SETTING)}
            ):
                sink(batch, f"stream-{query_id}-{batch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        has_state_conf = any(spark.conf.get(name, None) for name in _ROCKSDB_SETTINGS)
        with _override_conf(
            spark, _ROCKSDB_SETTINGS if large_state and not has_state_conf else {}
        ):
            query = writer.option("checkpointLocation", self.checkpoint).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def replay(job: Callable[..., None], *tables: DataFrame, num_batches: int = 3) -> None:
    """Replay stored tables through a streaming job to rebuild or test its output.

    Rows are split randomly into ``num_batches`` batches, so they arrive late and out of order.
    The job is called with one stream per table and a :class:`StreamConfig`. It is restarted
    for each batch and must recover from its checkpoint and its tables alone.
    """
    spark = tables[0].sparkSession
    base_dir = new_scratch_path(spark, "replay")
    streams = []
    for i, df in enumerate(tables):
        batched = df.withColumn(
            "delivery", F.floor(F.rand(seed=1000 * i) * num_batches)
        )
        batched.write.partitionBy("delivery").parquet(f"{base_dir}/waiting/{i}")
        files.make_folder(spark, f"{base_dir}/inbox/{i}")
        reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
        streams.append(reader.parquet(f"{base_dir}/inbox/{i}"))

    for batch_index in range(num_batches):
        for i in range(len(tables)):
            partition = f"{i}/delivery={batch_index}"
            if files.exists(spark, f"{base_dir}/waiting/{partition}"):
                files.move(
                    spark,
                    f"{base_dir}/waiting/{partition}",
                    f"{base_dir}/inbox/{partition}",
                )
        job(*streams, StreamConfig(f"{base_dir}/checkpoint"))


@contextmanager
def _override_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
