"""Map-side deduplication to reduce hot-key skew before a streaming shuffle."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deduplicate_locally(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row per ``key`` within each Arrow batch.

    Streaming deduplication has no built-in map-side combine or adaptive skew handling.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema)
