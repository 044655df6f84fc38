"""Feature preparation: stand encoding, the ordered train/test split, and weekly slot expansion."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridedemand.functions.clock import NIGHT_BAND, is_weekend
from ridedemand.operators.ranking import add_global_row_number

FEATURES = ("time_zone", "day_of_week", "is_weekend", "stand_id_encoded")
LABEL = "demand"

# Demand has no timestamp to sort by. This sort key is unique, which makes runs reproducible.
ROW_ORDER = ("day_of_week", "time_zone", "stand_id")
TRAIN_FRACTION = 0.8
MIN_ROWS_FOR_HOLDOUT = 50


def encode_first_seen(df: DataFrame, column: str, order_by: Sequence[str]) -> DataFrame:
    """Add ``<column>_encoded``, a 0-based index in order of first appearance, or -1 for null."""
    encoded_col = f"{column}_encoded"
    first_seen_df = (
        df.dropna(subset=column)
        .groupBy(column)
        .agg(F.min(F.struct(*order_by)).alias("first"))
    )
    numbered_df = add_global_row_number(first_seen_df, ["first", column], encoded_col)
    mapping_df = numbered_df.select(column, F.col(encoded_col).cast("int"))
    return df.join(mapping_df, column, "left").fillna(-1, encoded_col)


def ordered_split(
    df: DataFrame,
    order_by: Sequence[str],
    train_fraction: float = TRAIN_FRACTION,
    min_rows: int = MIN_ROWS_FOR_HOLDOUT,
) -> DataFrame:
    """Add ``row_no``, and flag the first ``train_fraction`` ``in_train`` and the rest ``in_test``.

    With fewer than ``min_rows`` rows there is too little data for a holdout, so every row is in
    both sets.
    """
    numbered_df = add_global_row_number(df, order_by, "row_no")
    row_count = numbered_df.count()
    if row_count < min_rows:
        return numbered_df.selectExpr("*", "true AS in_train", "true AS in_test")
    train_size = math.floor(row_count * train_fraction)
    return numbered_df.selectExpr(
        "*", f"row_no < {train_size} AS in_train", f"row_no >= {train_size} AS in_test"
    )


def build_training_data(demand: DataFrame) -> DataFrame:
    """Return demand with the model's features and the train/test split flags."""
    encoded_df = encode_first_seen(
        ordered_split(demand, ROW_ORDER), "stand_id", ["row_no"]
    )
    return encoded_df.selectExpr(
        "row_no", "stand_id", *FEATURES, LABEL, "in_train", "in_test"
    )


def cross_join_time_slots(stands: DataFrame) -> DataFrame:
    """Cross join ``stands`` with the 35 weekly time slots."""
    stand_days = stands.selectExpr("*", "explode(sequence(0, 6)) AS day_of_week")
    stand_slots = stand_days.selectExpr(
        "*", f"explode(sequence(0, {NIGHT_BAND})) AS time_zone"
    )
    return stand_slots.withColumn("is_weekend", is_weekend(F.col("day_of_week")))
