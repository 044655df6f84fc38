"""Distributed row numbering for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKETS_PER_PARTITION = 8


def add_group_row_number(
    df: DataFrame, group_col: str, id_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, a consecutive zero-based row number within each non-null ``group_col``.

    Rows are ordered by a hash of ``id_cols``. The leading hash bits split each group into buckets,
    which are numbered in parallel and offset by the row counts of the preceding buckets. The result
    does not depend on the number of buckets. ``df`` is read twice.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_bits = (num_partitions * _BUCKETS_PER_PARTITION - 1).bit_length()
    row_hash = F.xxhash64(*id_cols)
    bucketed = df.withColumn("_lane", F.shiftright(row_hash, 64 - bucket_bits))

    running_count = F.sum("count").over(Window.partitionBy(group_col).orderBy("_lane"))
    buckets = bucketed.groupBy(group_col, "_lane").count()
    buckets = buckets.select(
        group_col, "_lane", (running_count - F.col("count")).alias("_before")
    )

    bucket_row_number = F.row_number().over(
        Window.partitionBy(group_col, "_lane").orderBy(row_hash, *id_cols)
    )
    numbered = bucketed.join(buckets, [group_col, "_lane"]).withColumn(
        output_col, F.col("_before") + bucket_row_number - 1
    )
    return numbered.drop("_lane", "_before")
