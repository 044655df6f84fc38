"""Geospatial expressions. Functions take column names; coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridedemand.config import SERVICE_BBOX, BoundingBox

EARTH_RADIUS_KM = 6371


def is_finite(col_name: str) -> Column:
    """Check whether a value is finite: false for NaN and infinities, null for null input."""
    return F.expr(f"abs({col_name}) < double('Infinity')")


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(col_name), F.col(col_name))


def in_bbox(lat: str, lon: str, bbox: BoundingBox = SERVICE_BBOX) -> Column:
    """Check whether a point is within ``bbox`` (inclusive). Never true for a null coordinate."""
    return F.expr(
        f"{lat} BETWEEN {bbox.south}D AND {bbox.north}D AND {lon} BETWEEN {bbox.west}D AND {bbox.east}D"
    )


def haversine_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Return the great-circle distance in km between finite points; null if any input is null."""
    return F.expr(haversine_sql(lat1, lon1, lat2, lon2))


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return :func:`haversine_km` as a SQL string, for use within larger expressions."""

    def haversine(start: str, end: str) -> str:
        return f"pow(sin(radians({end} - {start}) / 2), 2)"

    cos_lat_product = f"cos(radians({lat1})) * cos(radians({lat2}))"
    hav_angle = f"{haversine(lat1, lat2)} + {cos_lat_product} * {haversine(lon1, lon2)}"
    # Floating-point error can push hav_angle slightly outside [0, 1]. Above 1, asin returns NaN
    # and the points are antipodal.
    return f"2 * {EARTH_RADIUS_KM} * nanvl(asin(sqrt(abs({hav_angle}))), pi() / 2)"
