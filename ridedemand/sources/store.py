"""Storage layer for Parquet tables with declared schemas."""

import re
import uuid
from collections.abc import Callable, Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedemand.config import LOCAL_ZONE
from ridedemand.functions.clock import utc_date
from ridedemand.operators.rides import Rides
from ridedemand.runtime import run_concurrently, create_small_df
from ridedemand.schemas import (
    CORE_TABLES,
    DATE,
    DISPATCHES,
    EVENT_DATE,
    LOAD_ID,
    REQUESTS,
    STANDS,
    STRING,
    Table,
    build_schema,
)
from ridedemand.sources import files

_PARTITIONS_BY_DAY = "partitions_by_day"
_VERSION_MARKER = "_version-"


class Store:
    """Parquet tables under ``root``. Only one application may write at a time.

    Time series are partitioned as ``event_date=<UTC day>/load_id=<load>``. Rewriting a load
    replaces only that load, so appends are idempotent across restarts. A table that is fully
    overwritten alternates between subdirectories ``a`` and ``b``. The one with the higher version
    marker is current; the marker is created only after the write completes. ``after_write`` is
    called with the table after each committed write.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        after_write: Callable[[Table], None] | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.landing = f"{self.root}/landing"
        self._after_write = after_write or (lambda table: None)

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def current_path(self, table: Table) -> str:
        """Return the directory of the table's current data, readable by any Parquet reader."""
        return (
            self.path(table)
            if table.is_partitioned
            else self._current_version(table)[1]
        )

    def has(self, table: Table) -> bool:
        return files.exists(self.spark, self.path(table))

    def create(self, tables: Sequence[Table] = CORE_TABLES) -> None:
        """Create each missing table as an empty file with its declared schema."""

        def create_table(table: Table) -> None:
            empty_df = create_small_df(self.spark, [], table.schema)
            if table.day_column:
                empty_df = empty_df.withMetadata(
                    table.day_column, {_PARTITIONS_BY_DAY: True}
                )
            empty_df.write.mode("ignore").parquet(self._schema_path(table))

        missing_tables = [
            table
            for table in tables
            if not files.exists(self.spark, self._schema_path(table))
        ]
        run_concurrently(self.spark, create_table, missing_tables)

    def describe(self, tables: Sequence[Table] = CORE_TABLES) -> DataFrame:
        """Return the columns, day column and row count of existing tables, read from storage."""

        def describe_table(table: Table) -> DataFrame:
            stored_schema = self.spark.read.parquet(self._schema_path(table)).schema
            day_column = next(
                (f.name for f in stored_schema if _PARTITIONS_BY_DAY in f.metadata),
                None,
            )
            return self.read(table).agg(
                F.lit(table.name).alias("table_name"),
                F.lit(",".join(stored_schema.names)).alias("column_names"),
                F.lit(day_column).cast("string").alias("day_column"),
                F.count("*").alias("row_count"),
            )

        return reduce(
            DataFrame.unionByName, run_concurrently(self.spark, describe_table, tables)
        )

    def read(self, table: Table) -> DataFrame:
        """Read the table's current data, including ``event_date`` and ``load_id`` for time series.

        Return an empty DataFrame if the table has never been written.
        """
        partition_types = (
            {EVENT_DATE: DATE, LOAD_ID: STRING} if table.day_column else {}
        )
        schema = build_schema({**table.types, **partition_types})
        if not self.has(table):
            return create_small_df(self.spark, [], schema)
        df = self.spark.read.schema(schema).parquet(self.current_path(table))
        return df.selectExpr(*table.columns) if table.partition_column else df

    def loads(self, table: Table) -> DataFrame:
        """List a time series' distinct (``event_date``, ``load_id``) pairs from its file paths."""
        schema = build_schema({EVENT_DATE: DATE, LOAD_ID: STRING})
        if not self.has(table):
            return create_small_df(self.spark, [], schema)
        listing = self.spark.read.load(
            self.path(table), "binaryFile", recursiveFileLookup=True
        )
        partition_pattern = f"/{EVENT_DATE}=([^/]+)/{LOAD_ID}=([^/]+)/[^/]+$"
        event_date, load_id = (
            F.regexp_extract("path", partition_pattern, group) for group in (1, 2)
        )
        return (
            listing.select(event_date.cast(DATE), load_id)
            .toDF(*schema.names)
            .distinct()
        )

    def rides(self, tz: str = LOCAL_ZONE) -> Rides:
        """Return the stored dispatches, requests and stands."""
        return Rides(self.read(DISPATCHES), self.read(REQUESTS), self.read(STANDS), tz)

    def create_views(self, tables: Sequence[Table] = CORE_TABLES) -> None:
        """Register each table's current data as a temporary view with the same name."""
        for table in tables:
            self.read(table).createOrReplaceTempView(table.name)

    def append(self, table: Table, df: DataFrame, load_id: str | None = None) -> None:
        """Append rows to a time series, partitioned by event date. Duplicates are kept.

        If ``load_id`` already exists, all of its previous rows are replaced.
        """
        day_column = table.day_column
        if day_column is None:
            raise ValueError(f"{table.name} is not a time series")
        event_date = F.coalesce(
            (
                F.col(day_column)
                if table.types[day_column] == DATE
                else utc_date(day_column)
            ),
            F.raise_error(f"{table.name}.{day_column} must not be null"),
        )
        previous_files = self._files_of_load(table, load_id) if load_id else []
        partition_columns = {
            EVENT_DATE: event_date,
            LOAD_ID: F.lit(load_id or new_load_id()),
        }
        output_df = df.selectExpr(*table.columns).withColumns(partition_columns)
        self._overwrite_partitions(table, output_df, EVENT_DATE, LOAD_ID)
        # Dynamic partition overwrite leaves stale files for dates that are no longer in the load.
        stale_files = [
            path for path in previous_files if files.exists(self.spark, path)
        ]
        for partition_dir in {path.rpartition("/")[0] for path in stale_files}:
            create_small_df(self.spark, [], table.schema).write.parquet(
                partition_dir, "overwrite"
            )
        self._after_write(table)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Atomically replace an unpartitioned table, even if ``df`` is empty."""
        if table.is_partitioned:
            raise ValueError(f"{table.name} is partitioned")
        version, current_dir = self._current_version(table)
        next_dir = f"{self.path(table)}/{'b' if version and current_dir.endswith('/a') else 'a'}"
        df.selectExpr(*table.columns).hint("rebalance").write.parquet(
            next_dir, "overwrite"
        )
        files.make_folder(self.spark, f"{next_dir}/{_VERSION_MARKER}{version + 1}")
        self._after_write(table)

    def replace_partitions(
        self, table: Table, df: DataFrame, emptied: Collection = ()
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate those listed in ``emptied``.

        Old files are kept until the write completes, so ``df`` may read from the same table.
        """
        column = table.partition_column
        self._overwrite_partitions(table, df.selectExpr(*table.columns), column)
        for value in emptied:
            empty_df = create_small_df(self.spark, [], table.schema).drop(column)
            empty_df.write.mode("overwrite").parquet(
                f"{self.path(table)}/{column}={value}"
            )
        self._after_write(table)

    def _overwrite_partitions(
        self, table: Table, df: DataFrame, *partition_columns: str
    ) -> None:
        # Rebalancing coalesces a small partition into one file and splits a large one into several.
        writer = df.hint("rebalance", partition_columns[0]).write.partitionBy(
            *partition_columns
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path(table), "overwrite"
        )

    def _schema_path(self, table: Table) -> str:
        """Return the stored schema's path. Scans skip directories starting with an underscore."""
        return f"{self.path(table)}/_meta/schema"

    def _current_version(self, table: Table) -> tuple[int, str]:
        """Return an unpartitioned table's current version and directory (its root for version 0)."""
        markers = files.glob_paths(
            self.spark, self.path(table), f"[ab]/{_VERSION_MARKER}*"
        )
        parts = (marker.rpartition(f"/{_VERSION_MARKER}") for marker in markers)
        return max(
            [
                (0, self.path(table)),
                *((int(version), path) for path, _, version in parts),
            ]
        )

    def _files_of_load(self, table: Table, load_id: str) -> list[str]:
        if not re.fullmatch(r"[\w.-]+", load_id):
            raise ValueError(f"a load id names a folder, which {load_id!r} cannot")
        pattern = f"{EVENT_DATE}=*/{LOAD_ID}={load_id}/*.parquet"
        return files.glob_paths(self.spark, self.path(table), pattern)


def new_load_id() -> str:
    return f"load-{uuid.uuid4().hex}"


def collect_distinct_values(df: DataFrame, column: str) -> list:
    """Collect a partition column's sorted, distinct, non-null values for partition pruning.

    For date partitions, the result size is bounded by the number of days, not the row count.
    """
    values = (row[0] for row in df.select(column).distinct().collect())
    return sorted(value for value in values if value is not None)
