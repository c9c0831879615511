"""Time range joins."""

from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode

from landfall.functions.times import epoch_micros, timedelta_to_micros, time_bucket
from landfall.operators.joins import spread_join


class TimeRangeJoin(NamedTuple):
    """A join that matches rows with the same non-null key and timestamps at most ``tolerance`` apart."""

    key: Sequence[str]
    left_time: str
    right_time: str
    tolerance: timedelta

    def join(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        """Return the matching pairs with ``gap_us``, the right timestamp minus the left in microseconds.

        This is an equi-join on key and time bucket, so a hot key is spread across tasks and each row is compared only
        with rows close in time. Each right row is replicated to two buckets, so pass the smaller side as ``right_df``.
        """
        tolerance_us = timedelta_to_micros(self.tolerance)
        width = 2 * self.tolerance
        left_us = col("_left_us")
        right_us = col("_right_us")
        buckets = array(
            time_bucket(right_us - tolerance_us, width),
            time_bucket(right_us + tolerance_us, width),
        )
        left_df = (
            left_df.dropna(subset=[*self.key, self.left_time])
            .withColumn("_left_us", epoch_micros(col(self.left_time)))
            .withColumn("_bucket", time_bucket(left_us, width))
        )
        right_df = (
            right_df.dropna(subset=[*self.key, self.right_time])
            .withColumn("_right_us", epoch_micros(col(self.right_time)))
            .withColumn("_bucket", explode(array_distinct(buckets)))
        )
        return (
            spread_join(left_df, right_df, [*self.key, "_bucket"])
            .withColumn("gap_us", right_us - left_us)
            .filter(F.abs("gap_us") <= tolerance_us)
            .drop("_bucket", "_left_us", "_right_us")
        )
