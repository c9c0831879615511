"""Key-based lookups against a table that may be too large to broadcast or to scan every few seconds."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from landfall.functions.columns import bucketize, quoted_col
from landfall.operators.joins import skew_join, semi_join
from landfall.operators.ordered import SLICE_COLUMN, assign_range_slices
from landfall.tables.bronze import BronzeTable
from landfall.workspace import staged

_KEY_RANGE_COLUMN = "key_range"


class LookupTable:
    """A table that is range-partitioned and sorted by a unique string or integer ``key``."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.table = BronzeTable(
            spark, path, partition_by=[_KEY_RANGE_COLUMN], rebalance=False
        )
        self.key = key

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``. Subsequent lookups in any process see the new data."""
        bucketed_df = assign_range_slices(
            rows.filter(quoted_col(self.key).isNotNull()), [self.key], []
        )
        with staged(bucketed_df.withColumnRenamed(SLICE_COLUMN, _KEY_RANGE_COLUMN)) as (
            staged_df,
            _,
        ):
            range_bounds = sorted(
                staged_df.groupBy(_KEY_RANGE_COLUMN)
                .agg(F.min(quoted_col(self.key)))
                .collect()
            )
            sorted_df = staged_df.sortWithinPartitions(
                _KEY_RANGE_COLUMN, quoted_col(self.key)
            )
            self.table.write(
                sorted_df,
                "overwrite",
                measures={"first_keys": lit(json.dumps(range_bounds))},
            )

    def look_up(self, rows: DataFrame) -> DataFrame:
        """Left join ``rows`` to the table on the key, reading only the partitions whose ranges cover its keys.

        ``rows`` is evaluated several times. Spark broadcasts its keys when they are small enough.
        """
        load = self.table.current()
        range_bounds = json.loads(load.notes["first_keys"])
        min_keys = lit([key for _, key in range_bounds]).cast(
            f"array<{load.schema[self.key].dataType.simpleString()}>"
        )
        buckets = (
            rows.select(bucketize(quoted_col(self.key), min_keys, len(range_bounds)))
            .distinct()
            .collect()
        )
        range_ids = [range_bounds[bucket - 1][0] for (bucket,) in buckets if bucket]
        lookup_df = (
            self.table.read(load.version)
            .filter(col(_KEY_RANGE_COLUMN).isin(range_ids))
            .drop(_KEY_RANGE_COLUMN)
        )
        return skew_join(
            rows, semi_join(lookup_df, rows, [self.key]), [self.key], "left"
        )
