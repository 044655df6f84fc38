"""Table definitions: columns, constraints and partitioning. Schemas are never inferred.

In demand and weight tables, ``time_zone`` is a time-of-day band (0 to 4), not a time zone. The
column name is part of the published document's format.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
STRING = StringType()
TIMESTAMP = TimestampType()
DATE = DateType()

EVENT_DATE = "event_date"
LOAD_ID = "load_id"

# A slot is a (day of week, time band) pair; a cell is a (stand, slot) pair.
SLOT_KEY = ["day_of_week", "time_zone"]
CELL_KEY = ["stand_id", *SLOT_KEY]
DAILY_KEY = ["service_day", *CELL_KEY]


@dataclass(frozen=True)
class Table:
    """Schema, constraints and partitioning of a table in the store.

    A table with a ``day_column`` is a time series: that column is required, and rows are
    appended to the partition for its UTC date. A table with a ``partition_column`` is
    overwritten per partition. Any other table is overwritten in full.
    """

    name: str
    types: Mapping[str, DataType]
    day_column: str | None = None
    partition_column: str | None = None
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    json_columns: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def is_partitioned(self) -> bool:
        return bool(self.day_column or self.partition_column)

    @property
    def schema(self) -> StructType:
        return build_schema(self.types)


def build_schema(types: Mapping[str, DataType]) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


REQUESTS = Table(
    "dispatch_requests",
    {
        "request_id": BIGINT,
        "user_id": BIGINT,
        "start_latitude": DOUBLE,
        "start_longitude": DOUBLE,
        "start_location": STRING,
        "start_name": STRING,
        "end_latitude": DOUBLE,
        "end_longitude": DOUBLE,
        "end_location": STRING,
        "end_name": STRING,
        "fare": BIGINT,
        "estimated_time": INT,
        "distance_km": DOUBLE,
        "requested_at": TIMESTAMP,
        "updated_at": TIMESTAMP,
        "status": STRING,
        "route_path": STRING,
    },
    day_column="requested_at",
    max_lengths={
        "start_location": 255,
        "start_name": 255,
        "end_location": 255,
        "end_name": 255,
        "status": 50,
    },
    json_columns=("route_path",),
)

DISPATCHES = Table(
    "dispatches",
    {
        "dispatch_id": BIGINT,
        "request_id": BIGINT,
        "user_id": BIGINT,
        "car_id": BIGINT,
        "car_number": STRING,
        "stand_id": STRING,
        "created_at": TIMESTAMP,
        "estimated_pickup_time": INT,
        "estimated_ride_time": INT,
        "fare": BIGINT,
        "status": STRING,
        "pickup_route_path": STRING,
        "dropoff_route_path": STRING,
    },
    day_column="created_at",
    max_lengths={"car_number": 50, "stand_id": 50, "status": 50},
    json_columns=("pickup_route_path", "dropoff_route_path"),
)

STANDS = Table(
    "taxi_stands",
    {
        "id": STRING,
        "latitude": DOUBLE,
        "longitude": DOUBLE,
        "name": STRING,
        "district": STRING,
    },
    max_lengths={"id": 50, "name": 255, "district": 100},
)

DEMAND = Table(
    "demand_aggregated",
    {
        "stand_id": STRING,
        "day_of_week": INT,
        "is_weekend": INT,
        "time_zone": INT,
        "demand": BIGINT,
    },
)

WEIGHT_TYPES = {
    "stand_id": STRING,
    "time_zone": INT,
    "day_of_week": INT,
    "weight": DOUBLE,
    "latitude": DOUBLE,
    "longitude": DOUBLE,
}
SNAPSHOT = Table("stand_weight", {**WEIGHT_TYPES, "updated_at": TIMESTAMP})
HISTORY = Table(
    "stand_weight_history",
    {**WEIGHT_TYPES, "created_at": TIMESTAMP},
    day_column="created_at",
)

CORE_TABLES = (REQUESTS, DISPATCHES, STANDS, DEMAND, SNAPSHOT, HISTORY)

# Target table for each export kind.
EXPORT_TABLES = {"requests": REQUESTS, "dispatches": DISPATCHES}
