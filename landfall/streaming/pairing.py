"""Stream-stream join that never drops matches because of late-arriving data.

Spark's built-in stream-stream join would need unbounded state, and it sends all rows of a hot key to one task. Instead,
input rows are stored in a table, and each micro-batch runs a skew-resistant batch join against the relevant dates.
"""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, to_date, unix_date

from landfall.operators.time_joins import TimeRangeJoin
from landfall.streaming.sinks import EVENT_DATE
from landfall.tables.bronze import BronzeTable
from landfall.tables.loads import LOAD_COLUMN, WriteTransaction
from landfall.tables.merge import insert_absent


class StreamStreamJoin:
    """Joins two streams and appends the matches to a table. Use ``write`` as the sink for the output of ``combine``.

    Input rows are deduplicated on all columns.
    """

    def __init__(self, output_table: BronzeTable, range_join: TimeRangeJoin):
        self.pairs = output_table
        self.rule = range_join
        self.seen = BronzeTable(
            output_table.spark,
            (output_table.location / "_seen").path,
            partition_by=[EVENT_DATE],
        )

    def combine(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        """Union both streams, dropping rows with a null join key or event time, which can never match."""

        def nest_columns(df: DataFrame, side: str, time_column: str) -> DataFrame:
            valid_df = df.dropna(subset=[*self.rule.key, time_column])
            return valid_df.select(
                to_date(time_column).alias(EVENT_DATE), struct("*").alias(side)
            )

        nested_df = nest_columns(left_df, "left", self.rule.left_time)
        return nested_df.unionByName(
            nest_columns(right_df, "right", self.rule.right_time),
            allowMissingColumns=True,
        )

    def write(self, batch_df: DataFrame, step: WriteTransaction) -> None:
        """Insert the batch's new rows into the state table, then join them and append the matches.

        If the query restarts between the two writes, the new rows are recovered from the load committed for ``step``.
        """
        if self.pairs.has_applied(step):
            return
        insert_absent(self.seen, batch_df.distinct(), batch_df.columns, step=step)
        version = self.seen.last_step(step.writer).version
        new_df = self.seen.written_by([version]).drop(LOAD_COLUMN)
        if version:
            existing_df = self.seen.read(version - 1).filter(self._is_near(new_df))
            joined_df = self._join(new_df, existing_df.union(new_df)).union(
                self._join(existing_df, new_df)
            )
        else:
            joined_df = self._join(new_df, new_df)
        self.pairs.write(joined_df, step=step)

    def _join(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        return self.rule.join(left_df.select("left.*"), right_df.select("right.*"))

    def _is_near(self, df: DataFrame) -> Column:
        """Build a partition-pruning predicate for the dates that could contain matches for ``df``."""
        days = math.ceil(self.rule.tolerance / timedelta(days=1))
        dates = df.select(unix_date(EVENT_DATE)).distinct().collect()
        return unix_date(EVENT_DATE).isin(
            [date + offset for (date,) in dates for offset in range(-days, days + 1)]
        )
