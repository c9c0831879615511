"""Stores a cursor's high-water mark in a dedicated table, where operators can inspect and rewind it."""

from pyspark.sql import SparkSession

from landfall.frames import small_frame
from landfall.functions.columns import quoted
from landfall.operators.cursor import get_max_cursor
from landfall.tables.bronze import BronzeTable
from landfall.tables.loads import WriteTransaction


class StateTable:
    """A single-row bronze table whose ``column`` holds the high-water mark as a string."""

    def __init__(self, spark: SparkSession, path: str, column: str):
        self.table = BronzeTable(spark, path)
        self.column = column

    def mark(self) -> str | None:
        """Return the saved high-water mark, or ``None`` if unset. Raises if the table exists but cannot be read."""
        return (
            get_max_cursor(self.table.read(), self.column)
            if self.table.exists()
            else None
        )

    def save(
        self, high_water_mark: str | None, step: WriteTransaction | None = None
    ) -> None:
        """Overwrite the high-water mark. Saving ``None`` makes the next run a full reload."""
        state_df = small_frame(
            self.table.spark, [(high_water_mark,)], f"{quoted(self.column)} string"
        )
        self.table.write(state_df, "overwrite", step=step)
