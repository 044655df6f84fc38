"""Queries that fetch, validate and load exports."""

from pyspark.sql import DataFrame, SparkSession

from ridedemand.jobs import ingest
from ridedemand.queries.inputs import (
    DISPATCH_ROWS,
    EXPORT_RESPONSES,
    REQUEST_ROWS,
    get_api_headers,
    create_empty_store,
    read_table,
)
from ridedemand.queries.sql_parts import rejection_reason_sql, valid_rows_sql
from ridedemand.runtime import run_concurrently, new_scratch_path
from ridedemand.schemas import DISPATCHES, EXPORT_TABLES, LOAD_ID, REQUESTS
from ridedemand.sources import exports, landing

_RAW_TABLES = {"requests": REQUEST_ROWS, "dispatches": DISPATCH_ROWS}


def fetch_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the recorded downloads into a landing folder and report on each. No network is used.

    Each request uses the session's API key and a 60-second timeout. A failed download leaves no
    file. File names are derived from the export's kind and id, so refetching adds no duplicates.
    """
    service = landing.ExportService(
        get_api_headers(spark), transport=landing.as_recorded
    )
    downloads = read_table(spark, folder, EXPORT_RESPONSES)
    report = landing.fetch_exports(
        downloads, new_scratch_path(spark, "landing"), service
    )
    return report.select(
        "export_id", "kind", "outcome", "file_name", "byte_count", "sha256"
    )


FETCH_EXPORTS_SQL = """
SELECT export_id, kind, outcome,
    if(outcome = 'landed', 'kind=' || url_encode(kind) || '/' || export_id || '.csv.gz', NULL)
        AS file_name,
    if(outcome = 'landed', octet_length(saved), NULL) AS byte_count,
    if(outcome = 'landed', sha256(saved), NULL) AS sha256
FROM (SELECT *, coalesce(body, ''::BLOB) AS saved,
        CASE WHEN http_status < 400 THEN 'landed' WHEN http_status >= 400 THEN 'http_error'
            ELSE 'no_response' END AS outcome
    FROM export_responses)
"""


def export_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each downloaded export can be loaded and, if not, why.

    The verdict is the first match among 'http_error', 'unreadable', 'empty', 'bad_header',
    'bad_record' and 'ok'. A corrupt export never blocks validation of the others.
    """
    return exports.validate_exports(read_table(spark, folder, EXPORT_RESPONSES)).drop(
        "fetched_at"
    )


def load_request_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Load the valid request exports into an empty day-partitioned table and return it.

    Each export loads all-or-nothing, and each failure is logged with its cause.
    """
    return _load_export_table(spark, folder, "requests")


def load_dispatch_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Load the valid dispatch exports into an empty day-partitioned table and return it.

    Each export loads all-or-nothing, and each failure is logged with its cause.
    """
    return _load_export_table(spark, folder, "dispatches")


def conform_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exported request rows that meet the table's constraints, cast to its schema.

    A row is invalid if a field fails to cast, is too long or does not hold the expected JSON, or
    if the row has no timestamp. The number of invalid rows is logged.
    """
    raw = read_table(spark, folder, REQUEST_ROWS)
    return ingest.conform_export_rows(raw, REQUESTS).drop("fetched_at")


CONFORM_REQUESTS_SQL = f"""
SELECT * EXCLUDE (fetched_at) FROM {valid_rows_sql(REQUEST_ROWS, REQUESTS)}
"""


def conform_dispatches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exported dispatch rows that meet the table's constraints, cast to its schema.

    The same rules apply as in :func:`conform_requests`. The number of invalid rows is logged.
    """
    raw = read_table(spark, folder, DISPATCH_ROWS)
    return ingest.conform_export_rows(raw, DISPATCHES).drop("fetched_at")


CONFORM_DISPATCHES_SQL = f"""
SELECT * EXCLUDE (fetched_at) FROM {valid_rows_sql(DISPATCH_ROWS, DISPATCHES)}
"""


def quarantine_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid export rows, and return each invalid field with its rejection reason."""
    store = create_empty_store(spark)

    def quarantine(kind: str) -> None:
        ingest.quarantine_rows(
            store, read_table(spark, folder, _RAW_TABLES[kind]), kind
        )

    run_concurrently(spark, quarantine, _RAW_TABLES)
    return ingest.quarantined_fields(store)


QUARANTINE_EXPORT_ROWS_SQL = "\nUNION ALL ".join(
    f"""SELECT '{kind}' AS kind, export_id, line_no, '{name}' AS column_name,
        {rejection_reason_sql(table, name)} AS reason, {name} AS raw_value
    FROM {_RAW_TABLES[kind].name} WHERE reason IS NOT NULL"""
    for kind, table in EXPORT_TABLES.items()
    for name in table.columns
)


def _load_export_table(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    store = create_empty_store(spark)
    ingest.load_exports(store, read_table(spark, folder, EXPORT_RESPONSES), kind)
    return store.read(EXPORT_TABLES[kind]).drop(LOAD_ID)
