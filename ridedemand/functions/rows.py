"""Row-level expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridedemand.schemas import TIMESTAMP, Table


def fingerprint(table: Table) -> Column:
    """Return a 32-byte SHA-256 hash of all columns of ``table``, for null-safe row comparison.

    Comparing hashes instead of full rows keeps long route values out of shuffles and streaming
    state.
    """
    column_exprs = [
        f"unix_micros({name}) AS {name}" if data_type == TIMESTAMP else name
        for name, data_type in table.types.items()
    ]
    return F.expr(f"unhex(sha2(to_json(struct({', '.join(column_exprs)})), 256))")
