"""Column helpers for document tables, which have ``doc_id``, ``text`` and any extra columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_bytes(name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(name), F.lit("")).cast("binary")


def document_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return F.struct(F.col("doc_id"), F.xxhash64(text_bytes()).alias("text_hash"))


def digest(value: Column) -> Column:
    """Return SHA-256 truncated to 16 bytes, to shuffle in place of a large value."""
    return F.substring(F.unhex(F.sha2(value, 256)), 1, 16)


class PassthroughColumns:
    """Passes input columns through an operator under temporary names to avoid collisions."""

    def __init__(self, df: DataFrame) -> None:
        self._rows = df
        self.names = [f"_carried_{index}" for index in range(len(df.columns))]

    def __getitem__(self, name: str) -> Column:
        return F.col(
            self.names[
                [input_name.lower() for input_name in self._rows.columns].index(name)
            ]
        )

    def beside(self, *columns: Column | str) -> DataFrame:
        """Select the renamed passthrough columns plus ``columns`` computed from the input."""
        combined = self._rows.select("*", *columns)
        return combined.toDF(*self.names, *combined.columns[len(self.names) :])

    def restore(self, df: DataFrame, **output_cols: Column) -> DataFrame:
        """Restore the input column names. ``output_cols`` replace those columns or are appended."""
        restored_cols = [
            output_cols.pop(input_name.lower(), F.col(temp_name)).alias(input_name)
            for temp_name, input_name in zip(self.names, self._rows.columns)
        ]
        return df.select(
            *restored_cols,
            *(column.alias(name) for name, column in output_cols.items()),
        )
