"""Load exports into the store and quarantine invalid rows."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from ridedemand.functions.clock import as_utc, utc_date
from ridedemand.functions.rows import fingerprint
from ridedemand.operators.conform import get_invalid_rows, valid_rows
from ridedemand.operators.filters import during, filter_partitions
from ridedemand.operators.skew import broadcast_if_small
from ridedemand.runtime import checkpoint_df, create_small_df, stage_as_parquet
from ridedemand.schemas import (
    BIGINT,
    DISPATCHES,
    EVENT_DATE,
    EXPORT_TABLES,
    LOAD_ID,
    STRING,
    TIMESTAMP,
    Table,
)
from ridedemand.sources.exports import validate_records, has_failed, compute_verdicts
from ridedemand.sources.landing import ExportService, fetch_exports
from ridedemand.sources.store import Store, collect_distinct_values, new_load_id

log = logging.getLogger(__name__)

# Columns that trace a row back to its source export.
LINEAGE_COLUMNS = ("export_id", "line_no", "fetched_at")

# The low bits of a downloaded export's id hold its attempt counter.
_ATTEMPT_MASK = 0xFFF

EXPORT_LOGS = {
    kind: Table(
        f"{kind}_export_log",
        {
            "export_id": BIGINT,
            "fetched_at": TIMESTAMP,
            "verdict": STRING,
            "records": BIGINT,
            "bad_records": BIGINT,
            "path": STRING,
        },
        day_column="fetched_at",
    )
    for kind in EXPORT_TABLES
}

QUARANTINE = Table(
    "export_quarantine",
    {
        "kind": STRING,
        "export_id": BIGINT,
        "line_no": BIGINT,
        "fetched_at": TIMESTAMP,
        "raw_fields": MapType(STRING, STRING),
        "faults": MapType(STRING, STRING),
    },
    day_column="fetched_at",
)


@dataclass(frozen=True)
class LoadReport:
    records: int
    failed_exports: int


def download_exports(
    store: Store,
    urls: Mapping[str, Sequence[str]],
    as_of: datetime,
    service: ExportService,
) -> DataFrame:
    """Download a nightly run's exports, given as URLs by kind, to the store's landing directory.

    An export's id is a hash of its kind, URL and ``as_of``, plus its number of failed attempts.
    A rerun therefore downloads only the exports that could not be loaded, and corrupt files are
    retained for inspection.
    """
    download_rows = [
        (kind, url, as_utc(as_of)) for kind in urls for url in sorted(set(urls[kind]))
    ]
    downloads_df = create_small_df(
        store.spark, download_rows, "kind string, url string, fetched_at timestamp"
    )
    first_id_expr = f"xxhash64(kind, url, fetched_at) & ~{_ATTEMPT_MASK}L AS first_id"
    export_log_df = reduce(DataFrame.union, map(store.read, EXPORT_LOGS.values()))
    failed_df = during(export_log_df, "fetched_at", as_of).filter(has_failed())
    failure_counts_df = failed_df.groupBy(
        F.expr(f"export_id & ~{_ATTEMPT_MASK}L AS first_id")
    ).count()
    exports_df = (
        downloads_df.selectExpr("*", first_id_expr)
        .join(failure_counts_df, "first_id", "left")
        .selectExpr("first_id + coalesce(count, 0) AS export_id", *downloads_df.columns)
    )
    return fetch_exports(exports_df, store.landing, service)


def load_exports(
    store: Store,
    exports: DataFrame,
    kind: str,
    load_id: str | None = None,
    source_tz: str = "UTC",
) -> LoadReport:
    """Append exports of the given kind to their table. Each export is loaded all-or-nothing.

    Each export's verdict is written to the export log for that kind, so failures and their causes
    can be looked up. Exports already stored by another load are skipped, and reusing a ``load_id``
    overwrites that load. Records are not deduplicated.
    """
    table = EXPORT_TABLES[kind]
    export_log = EXPORT_LOGS[kind]
    load_id = load_id or new_load_id()
    loaded_df = (
        store.read(export_log)
        .filter("verdict = 'ok'")
        .filter(F.col(LOAD_ID) != load_id)
    )
    pending_df = exports.filter(F.col("kind") == kind).join(
        loaded_df, "export_id", "left_anti"
    )

    records_df = stage_as_parquet(
        validate_records(pending_df, table, source_tz), "records"
    )
    verdicts_df = checkpoint_df(compute_verdicts(pending_df, records_df))
    totals = (
        verdicts_df.groupBy("verdict", has_failed().alias("has_failed"))
        .agg(F.count("*").alias("exports"), F.sum("records").alias("records"))
        .collect()
    )
    failure_counts = {row.verdict: row.exports for row in totals if row.has_failed}
    report = LoadReport(
        records=sum(row.records for row in totals if row.verdict == "ok"),
        failed_exports=sum(failure_counts.values()),
    )
    if totals:
        failed_df = broadcast_if_small(
            verdicts_df.filter(has_failed()), report.failed_exports
        )
        valid_df = records_df.join(failed_df, "export_id", "left_anti")
        store.append(table, valid_df.filter("line_no IS NOT NULL"), load_id)
        store.append(export_log, verdicts_df, load_id)

    log.info("loaded %d records into %s", report.records, table.name)
    if failure_counts:
        log.warning(
            "failed exports: %s; each is listed in %s",
            failure_counts,
            store.path(export_log),
        )
    return report


def conform_export_rows(
    raw_df: DataFrame, table: Table, source_tz: str = "UTC"
) -> DataFrame:
    """Validate export rows once, log the invalid count, and return the typed valid rows."""
    valid_df = stage_as_parquet(
        valid_rows(raw_df, table, LINEAGE_COLUMNS, source_tz), "valid-rows"
    )
    total_count = raw_df.count()
    invalid_count = total_count - valid_df.count()
    level = logging.WARNING if invalid_count else logging.INFO
    log.log(
        level,
        "%d of %d rows for %s are invalid",
        invalid_count,
        total_count,
        table.name,
    )
    return valid_df


def quarantine_rows(
    store: Store, raw_df: DataFrame, kind: str, load_id: str | None = None
) -> None:
    """Quarantine each invalid export row once, with its raw fields and errors, for later repair."""
    invalid_df = get_invalid_rows(
        raw_df, EXPORT_TABLES[kind], LINEAGE_COLUMNS
    ).withColumn("kind", F.lit(kind))
    store.append(QUARANTINE, invalid_df, f"{load_id or new_load_id()}-{kind}")


def quarantined_fields(store: Store) -> DataFrame:
    """Return one row per invalid field in the quarantine table."""
    fields_df = store.read(QUARANTINE).selectExpr(
        "*", "explode(faults) AS (column_name, reason)"
    )
    raw_value_expr = "raw_fields[column_name] AS raw_value"
    return fields_df.selectExpr(
        "kind", "export_id", "line_no", "column_name", "reason", raw_value_expr
    )


def append_new_dispatches(store: Store, incoming_df: DataFrame) -> None:
    """Deduplicate incoming dispatches and append those that are not already stored.

    Duplicates share a timestamp, so only the date partitions of the incoming rows are scanned.
    """
    event_dates = collect_distinct_values(
        incoming_df.select(utc_date("created_at").alias(EVENT_DATE)), EVENT_DATE
    )
    row_hash = fingerprint(DISPATCHES).alias("fingerprint")
    existing_hashes_df = (
        filter_partitions(store.read(DISPATCHES), EVENT_DATE, event_dates)
        .select(row_hash)
        .distinct()
    )
    deduplicated_df = incoming_df.select("*", row_hash).dropDuplicates(["fingerprint"])
    store.append(
        DISPATCHES, deduplicated_df.join(existing_hashes_df, "fingerprint", "left_anti")
    )
