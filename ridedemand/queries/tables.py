"""Queries that initialize the store and maintain its input tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedemand.functions.clock import utc_date
from ridedemand.jobs import ingest, upserts
from ridedemand.plans.stand_imports import find_import_key_violations
from ridedemand.queries.inputs import (
    DISPATCH_ROWS,
    REQUEST_ROWS,
    STAND_IMPORTS,
    copy_tables,
    create_empty_store,
    read_table,
    create_seeded_store,
)
from ridedemand.queries.sql_parts import (
    UPSERTED_STANDS_CTES,
    utc_date_sql,
    valid_rows_sql,
)
from ridedemand.schemas import (
    CORE_TABLES,
    DISPATCHES,
    EVENT_DATE,
    HISTORY,
    REQUESTS,
    STANDS,
)

_TIME_SERIES_TABLES = (REQUESTS, DISPATCHES, HISTORY)


def create_store(spark: SparkSession, folder: str) -> DataFrame:
    """Create, populate and describe a store. The second ``create`` call must be a no-op."""
    store = create_empty_store(spark)
    store.create()
    copy_tables(store, folder, (*_TIME_SERIES_TABLES, STANDS))
    store.create()
    return store.describe()


CREATE_STORE_SQL = "\nUNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, '{",".join(table.columns)}' AS column_names,
        nullif('{table.day_column or ""}', '') AS day_column, count(*) AS row_count
    FROM {table.name if table in (*_TIME_SERIES_TABLES, STANDS) else "range(0)"}"""
    for table in CORE_TABLES
)


def write_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Write the three time series tables partitioned by UTC date and summarize each partition.

    This layout lets ``during`` and ``filter_recent`` prune partitions outside the requested
    date range.
    """
    store = create_seeded_store(spark, folder, *_TIME_SERIES_TABLES)
    table_dfs = (
        store.read(table).selectExpr(
            f"'{table.name}' AS table_name", EVENT_DATE, f"{table.day_column} AS ts"
        )
        for table in _TIME_SERIES_TABLES
    )
    return (
        reduce(DataFrame.union, table_dfs)
        .groupBy("table_name", EVENT_DATE)
        .agg(
            F.count("*").alias("row_count"),
            F.min("ts").alias("first_at"),
            F.max("ts").alias("last_at"),
        )
    )


WRITE_BY_DAY_SQL = "\nUNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, {utc_date_sql(table.day_column)} AS event_date,
        count(*) AS row_count, min({table.day_column}) AS first_at,
        max({table.day_column}) AS last_at
    FROM {table.name} GROUP BY event_date"""
    for table in _TIME_SERIES_TABLES
)


def stand_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stand ids that would violate the primary key if the import were appended."""
    stands, imports = (
        read_table(spark, folder, table) for table in (STANDS, STAND_IMPORTS)
    )
    return find_import_key_violations(stands, imports)


STAND_KEY_VIOLATIONS_SQL = """
SELECT id, CASE WHEN id IS NULL THEN 'null_id' WHEN sum(imported) > 1 THEN 'repeated'
        ELSE 'already_stored' END AS problem,
    sum(1 - imported)::BIGINT AS stored_rows, sum(imported)::BIGINT AS imported_rows
FROM (SELECT id, 0 AS imported FROM taxi_stands UNION ALL SELECT id, 1 FROM stand_imports)
GROUP BY id HAVING id IS NULL OR count(*) > 1
"""


def upsert_stands(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the import into a copy of the stands table and return each row with its action.

    Rejected rows go to a quarantine table. The upsert is idempotent.
    """
    store = create_seeded_store(spark, folder, STANDS)
    actions = upserts.upsert_stands(store, read_table(spark, folder, STAND_IMPORTS))
    return store.read(STANDS).join(actions.select("id", "action"), "id")


UPSERT_STANDS_SQL = f"""
WITH {UPSERTED_STANDS_CTES}
SELECT u.*, CASE WHEN s.id IS NULL THEN 'inserted'
    WHEN (u.latitude, u.longitude, u.name, u.district)
        IS DISTINCT FROM (s.latitude, s.longitude, s.name, s.district) THEN 'updated'
    ELSE 'unchanged' END AS action
FROM upserted u LEFT JOIN taxi_stands s ON u.id = s.id
"""


def merge_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the latest version of each stored request, then merge in the valid exported rows.

    The merge is idempotent: merging the same rows again writes nothing.
    """
    store = create_empty_store(spark)
    upserts.merge_requests(store, read_table(spark, folder, REQUESTS), origin="stored")
    incoming_df = ingest.conform_export_rows(
        read_table(spark, folder, REQUEST_ROWS), REQUESTS
    )
    upserts.merge_requests(store, incoming_df)
    return store.read(upserts.LATEST_REQUESTS).drop(EVENT_DATE)


MERGE_REQUESTS_SQL = f"""
SELECT * FROM (
    SELECT *, 'stored' AS origin FROM dispatch_requests
    UNION ALL SELECT * EXCLUDE (export_id, line_no, fetched_at), 'incoming'
    FROM {valid_rows_sql(REQUEST_ROWS, REQUESTS)})
WHERE request_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY updated_at DESC NULLS LAST, origin,
    {", ".join(f"{name} DESC NULLS LAST" for name in REQUESTS.columns)}) = 1
"""


def append_new_dispatches(spark: SparkSession, folder: str) -> DataFrame:
    """Append new exported dispatches to a copy of the table and return row counts per day.

    The append is idempotent, so reloading the same exports cannot inflate demand.
    """
    store = create_seeded_store(spark, folder, DISPATCHES)
    # A DataFrame's file listing is fixed at creation, so this one excludes the appended rows.
    existing_df = store.read(DISPATCHES)
    incoming_df = ingest.conform_export_rows(
        read_table(spark, folder, DISPATCH_ROWS), DISPATCHES
    )
    ingest.append_new_dispatches(store, incoming_df)

    dfs_by_metric = {
        "stored_rows": existing_df,
        "incoming_rows": incoming_df.withColumn(EVENT_DATE, utc_date("created_at")),
        "final_rows": store.read(DISPATCHES),
    }
    tagged_dfs = (
        df.select(EVENT_DATE, F.lit(name).alias("tally"))
        for name, df in dfs_by_metric.items()
    )
    counts = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy(EVENT_DATE)
        .agg(
            *(F.count_if(F.col("tally") == name).alias(name) for name in dfs_by_metric)
        )
    )
    appended_expr = "final_rows - stored_rows AS appended_rows"
    return counts.selectExpr(
        EVENT_DATE, "stored_rows", "incoming_rows", appended_expr, "final_rows"
    )


APPEND_NEW_DISPATCHES_SQL = f"""
WITH incoming AS (
    SELECT * EXCLUDE (export_id, line_no, fetched_at)
    FROM {valid_rows_sql(DISPATCH_ROWS, DISPATCHES)})
SELECT {utc_date_sql("created_at")} AS event_date,
    count(*) FILTER (part = 'stored') AS stored_rows,
    count(*) FILTER (part = 'incoming') AS incoming_rows,
    count(*) FILTER (part = 'new') AS appended_rows,
    count(*) FILTER (part <> 'incoming') AS final_rows
FROM (SELECT created_at, 'stored' AS part FROM dispatches
    UNION ALL SELECT created_at, 'incoming' FROM incoming
    UNION ALL SELECT created_at, 'new' FROM (FROM incoming EXCEPT FROM dispatches))
GROUP BY ALL
"""
