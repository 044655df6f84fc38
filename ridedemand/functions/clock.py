"""Date and time helpers for timestamp columns.

All functions use an explicit time zone and operate on epoch seconds, so results are independent
of the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridedemand.config import LOCAL_ZONE, LOOKBACK_HOURS, SERVICE_DAY_START_HOUR

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

# First and last local hour of bands 0 to 3: morning rush, daytime, evening rush, late evening.
# All other hours are the night band.
BAND_HOURS = ((7, 9), (10, 16), (17, 20), (21, 23))
NIGHT_BAND = 4
WEEKEND_DAYS = (5, 6)


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are rejected, as they depend on the host time zone."""
    if dt.tzinfo is None:
        raise ValueError(f"{dt} needs a time zone")
    return dt.astimezone(UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a timestamp literal column."""
    return F.expr(f"TIMESTAMP_LTZ '{as_utc(dt).isoformat()}'")


def lookback_start(as_of: datetime, hours: float = LOOKBACK_HOURS) -> datetime:
    """Return the start of the lookback window, ``hours`` of elapsed time before ``as_of``."""
    return as_utc(as_of) - timedelta(hours=hours)


def utc_date(ts: Column | str) -> Column:
    """Return the date of ``ts`` in UTC."""
    return _epoch_seconds_to_date(F.unix_seconds(ts))


def local_date(ts: Column | str, tz: str = LOCAL_ZONE) -> Column:
    """Return the date of ``ts`` in ``tz``."""
    return _epoch_seconds_to_date(_local_epoch_seconds(ts, tz))


def service_day(ts: Column | str, tz: str = LOCAL_ZONE) -> Column:
    """Return the start date of the service day (02:00 to 02:00 local time) containing ``ts``."""
    return _epoch_seconds_to_date(
        _local_epoch_seconds(ts, tz) - SERVICE_DAY_START_HOUR * HOUR_SECONDS
    )


def service_day_end(day: Column | str, tz: str = LOCAL_ZONE) -> Column:
    """Return the timestamp at which a service day ends and the next one begins."""
    next_midnight = (F.unix_date(day).cast("bigint") + 1) * DAY_SECONDS
    local_end = F.timestamp_seconds(
        next_midnight + SERVICE_DAY_START_HOUR * HOUR_SECONDS
    )
    return F.to_utc_timestamp(local_end, tz)


def day_of_week(ts: Column | str, tz: str = LOCAL_ZONE) -> Column:
    """Return the local day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.weekday(local_date(ts, tz))


def hour_of_day(ts: Column | str, tz: str = LOCAL_ZONE) -> Column:
    """Return the local hour (0 to 23)."""
    return (
        F.pmod(_local_epoch_seconds(ts, tz), F.lit(DAY_SECONDS)) / HOUR_SECONDS
    ).cast("int")


def is_weekend(weekday: Column) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return F.when(weekday.isin(*WEEKEND_DAYS), 1).otherwise(0)


def time_band(hour: Column) -> Column:
    """Map a local hour to its time-of-day band (0 to 4)."""
    bands = [NIGHT_BAND] * 24
    for band, (first_hour, last_hour) in enumerate(BAND_HOURS):
        bands[first_hour : last_hour + 1] = [band] * (last_hour - first_hour + 1)
    band_by_hour = F.expr(f"array{tuple(bands)}")
    return F.coalesce(F.get(band_by_hour, hour), F.lit(NIGHT_BAND))


def time_slot_columns(ts: Column | str, tz: str = LOCAL_ZONE) -> list[Column]:
    """Return the weekly time slot of ``ts``: ``day_of_week`` and ``time_zone`` (the time band)."""
    return [
        day_of_week(ts, tz).alias("day_of_week"),
        time_band(hour_of_day(ts, tz)).alias("time_zone"),
    ]


def time_bucket(ts: Column | str, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of size ``width`` that contains ``ts``."""
    epoch_micros = F.unix_micros(ts)
    width_micros = F.lit(to_microseconds(width))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, width_micros), width_micros
    )


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to whole microseconds, the precision of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds; negative if ``end`` precedes ``start``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def timestamp_text(ts: Column | str) -> Column:
    """Format ``ts`` as a UTC string with microsecond precision."""
    # Avoid date_format: it uses the session time zone, which may have a DST gap.
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    datetime_str = F.timestamp_add("SECOND", F.unix_seconds(ts), epoch).cast("string")
    return F.format_string(
        "%s.%06d", datetime_str, F.pmod(F.unix_micros(ts), F.lit(10**6))
    )


def _local_epoch_seconds(ts: Column | str, tz: str) -> Column:
    return F.unix_seconds(F.from_utc_timestamp(ts, tz))


def _epoch_seconds_to_date(seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(seconds / DAY_SECONDS).cast("int"))
