"""Shared SQL fragments for the queries' DuckDB statements."""

from ridedemand.schemas import BIGINT, DOUBLE, INT, TIMESTAMP, Table

AS_OF_SQL = "TIMESTAMPTZ '2026-05-29 17:00:00+00'"


def haversine_km_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return f"""12742 * asin(sqrt(abs(pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2}))
        * pow(sin(radians({lon2} - {lon1}) / 2), 2))))"""


def in_box_sql(prefix: str) -> str:
    return f"({prefix}_latitude BETWEEN 37.4 AND 37.7 AND {prefix}_longitude BETWEEN 126.8 AND 127.2)"


def slot_sql(ts: str, tz: str = "Asia/Seoul") -> str:
    """Return SQL for the ``day_of_week``, ``is_weekend`` and ``time_zone`` columns."""
    local_ts = f"timezone('{tz}', {ts})"
    return f"""(isodow({local_ts}) - 1)::INT AS day_of_week, (isodow({local_ts}) > 5)::INT AS is_weekend,
        CASE WHEN hour({local_ts}) < 7 THEN 4 WHEN hour({local_ts}) < 10 THEN 0
            WHEN hour({local_ts}) < 17 THEN 1 WHEN hour({local_ts}) < 21 THEN 2 ELSE 3 END AS time_zone"""


def service_day_sql(ts: str) -> str:
    return f"(timezone('Asia/Seoul', {ts}) - INTERVAL 2 HOUR)::DATE"


def utc_date_sql(ts: str) -> str:
    return f"timezone('UTC', {ts})::DATE"


def finite_sql(*columns: str) -> str:
    return ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in columns
    )


def points_sql(prefix: str = "start") -> str:
    """Return a subquery of distinct request points (``lat``, ``lon``) within the bounding box."""
    return f"""(SELECT DISTINCT {prefix}_latitude AS lat, {prefix}_longitude AS lon
        FROM dispatch_requests WHERE {in_box_sql(prefix)})"""


def nearest_sql(points: str, stands: str = "taxi_stands") -> str:
    """Return a subquery of each point with its nearest stand's ``id`` and distance in ``km``."""
    return f"""(SELECT lat, lon, arg_min(id, (coalesce(km, 1e9), id)) AS id, min(km) AS km
        FROM (SELECT lat, lon, id, {haversine_km_sql("lat", "lon", "latitude", "longitude")} AS km
            FROM {points}, (SELECT id, {finite_sql("latitude", "longitude")} FROM {stands}))
        GROUP BY lat, lon)"""


PICKUPS_CTE = f"""pickups AS (
    SELECT d.dispatch_id, d.request_id, d.created_at, d.stand_id AS assigned_stand_id,
        r.user_id, r.requested_at, r.start_latitude, r.start_longitude, r.end_latitude,
        r.end_longitude, n.id AS stand_id, n.km,
        {service_day_sql("d.created_at")} AS service_day, {slot_sql("d.created_at")}
    FROM dispatches d
    JOIN dispatch_requests r USING (request_id)
    JOIN {nearest_sql(points_sql())} n ON n.lat = r.start_latitude AND n.lon = r.start_longitude)"""

DEMAND_CTES = f"""{PICKUPS_CTE}, demand AS (
    SELECT stand_id, day_of_week, is_weekend, time_zone, count(*) AS demand
    FROM pickups WHERE created_at >= {AS_OF_SQL} - INTERVAL 24 HOUR GROUP BY ALL)"""

DAILY_CTES = f"""{PICKUPS_CTE}, daily AS (
    SELECT service_day, stand_id, day_of_week, is_weekend, time_zone, count(*) AS demand
    FROM pickups GROUP BY ALL)"""

UPSERTED_STANDS_CTES = """accepted AS (
    SELECT * FROM stand_imports
    QUALIFY count(*) OVER (PARTITION BY id) = 1 AND length(id) <= 50
        AND coalesce(length(name), 0) <= 255 AND coalesce(length(district), 0) <= 100),
upserted AS (
    SELECT * FROM accepted
    UNION ALL SELECT * FROM taxi_stands WHERE id NOT IN (SELECT id FROM accepted))"""

LATEST_WEIGHTS_CTE = """latest AS (
    SELECT stand_id, time_zone, day_of_week, weight, latitude, longitude, created_at AS updated_at
    FROM stand_weight_history
    QUALIFY created_at = max(created_at) OVER (PARTITION BY stand_id, time_zone, day_of_week))"""


def cast_field_sql(table: Table, column: str) -> tuple[str, str]:
    """Return the SQL that casts an export field, and the rejection reason for a failed cast."""
    trimmed = f"trim({column}, ' ')"
    data_type = table.types[column]
    if data_type in (BIGINT, INT):
        digits = rf"regexp_extract({trimmed}, '^([+-]?\d+)(\.0+)?$', 1)"
        return f"try_cast({digits} AS {data_type.simpleString()})", "bad_integer"
    if data_type == DOUBLE:
        is_numeric = (
            rf"regexp_full_match({trimmed}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
        )
        number = f"try_cast({trimmed} AS DOUBLE)"
        return (
            f"CASE WHEN {is_numeric} AND isfinite({number}) THEN {number} END",
            "bad_double",
        )
    if data_type == TIMESTAMP:
        ts_pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
        ts_with_offset = rf"""CASE WHEN regexp_full_match({trimmed}, '{ts_pattern}') THEN {trimmed} || 'Z'
            WHEN regexp_full_match({trimmed}, '{ts_pattern}(Z|[+-]\d\d(:\d\d)?)') THEN {trimmed} END"""
        return f"try_cast({ts_with_offset} AS TIMESTAMPTZ)", "bad_timestamp"
    if column in table.json_columns:
        without_strings = rf"""regexp_replace({column}, '"([^"\\]|\\.)*"', '0', 'g')"""
        is_nonstandard = rf"regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf')"
        return (
            f"CASE WHEN json_valid({column}) AND NOT {is_nonstandard} THEN {column} END",
            "bad_json",
        )
    max_length = table.max_lengths[column]
    return (
        f"CASE WHEN length({column}) BETWEEN 1 AND {max_length} THEN {column} END",
        "too_long",
    )


def rejection_reason_sql(table: Table, column: str) -> str:
    cast_expr, reason = cast_field_sql(table, column)
    blank_reason = "'missing'" if column == table.day_column else "NULL"
    return f"""CASE WHEN coalesce({column}, '') = '' THEN {blank_reason}
        WHEN ({cast_expr}) IS NULL THEN '{reason}' END"""


def valid_rows_sql(raw_table: Table, table: Table) -> str:
    """Return a subquery of valid export rows, cast to the table schema, with source metadata."""
    casts = ", ".join(
        f"{cast_field_sql(table, name)[0]} AS {name}" for name in table.columns
    )
    rejection_reasons = ", ".join(
        rejection_reason_sql(table, name) for name in table.columns
    )
    return f"""(SELECT export_id, line_no, fetched_at, {casts}
        FROM (SELECT * FROM {raw_table.name} WHERE coalesce({rejection_reasons}) IS NULL))"""
