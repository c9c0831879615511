"""Audits of ingested stream records. Topic partitions can be very large, so they are never sorted in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    expr,
    greatest,
    length,
    lit,
    percentile_approx,
    regexp_extract_all,
    shiftright,
    size,
    to_date,
    zeroifnull,
)

from landfall.functions.times import MICROS_PER_SECOND, micros_between
from landfall.operators.ordered import (
    SLICE_COLUMN,
    RunningAggregate,
    with_running_aggregates,
)
from landfall.operators.profiling import QUANTILE_ACCURACY
from landfall.sources.messages import TOPIC_PARTITION_COLUMNS, OFFSET_KEY_COLUMNS

_WORD_BITS = 6
# Each topic partition is split into ranges of 2**_WINDOW_BITS rows, and each range is sorted by a single task.
_WINDOW_BITS = 16


def compute_daily_traffic(records: DataFrame) -> DataFrame:
    """Return ``records`` (including duplicates), ``value_bytes`` and the offset range per partition and day."""
    return records.groupBy(
        *TOPIC_PARTITION_COLUMNS, to_date("msg_ts").alias("msg_date")
    ).agg(
        count("*").alias("records"),
        F.sum(zeroifnull(length("msg_value"))).alias("value_bytes"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Return distinct ``records``, duplicates (``repeats``), first and next offsets, and offset gaps per partition.

    Every 64 consecutive offsets are first aggregated map-side into one bitmask. The bitmasks are then merged into
    blocks, and the blocks into partitions.
    """
    bitmasks = records.groupBy(
        *TOPIC_PARTITION_COLUMNS, shiftright("msg_offset", _WORD_BITS)
    ).agg(
        bit_or(expr("shiftleft(1L, int(msg_offset & 63))")).alias("mask"),
        count("*").alias("rows"),
        F.min("msg_offset").alias("first_offset"),
        (F.max("msg_offset") + 1).alias("next_offset"),
    )
    gaps = regexp_extract_all(F.bin("mask"), lit("(0+)1"))
    widest_gap = zeroifnull(length(array_max(gaps)))
    bitmasks = bitmasks.withColumns(
        {"records": bit_count("mask"), "gaps": size(gaps), "widest_gap": widest_gap}
    )
    block_id = shiftright("first_offset", _WORD_BITS + _WINDOW_BITS)
    blocks = _merge_offset_ranges(
        bitmasks.withColumn("block", block_id), [*TOPIC_PARTITION_COLUMNS, "block"]
    )
    return _merge_offset_ranges(blocks, TOPIC_PARTITION_COLUMNS).select(
        *TOPIC_PARTITION_COLUMNS,
        "records",
        (col("rows") - col("records")).alias("repeats"),
        "first_offset",
        "next_offset",
        "gaps",
        (col("next_offset") - col("first_offset") - col("records")).alias(
            "missing_offsets"
        ),
        "widest_gap",
    )


def summarize_late_records(records: DataFrame) -> DataFrame:
    """Per topic and day, count distinct records out of timestamp order in their partition and report their lateness."""
    deduplicated_df = records.select(*OFFSET_KEY_COLUMNS, "msg_ts").distinct()
    sliced_df = deduplicated_df.withColumn(
        SLICE_COLUMN, shiftright("msg_offset", _WINDOW_BITS)
    )
    lateness_df = with_running_aggregates(
        sliced_df,
        TOPIC_PARTITION_COLUMNS,
        ["msg_offset"],
        newest=RunningAggregate(F.max, col("msg_ts")),
    )
    lateness = col("lateness")
    lateness_df = lateness_df.withColumn(
        "lateness", micros_between(col("msg_ts"), greatest("newest", "msg_ts"))
    )
    return lateness_df.groupBy("topic", to_date("msg_ts").alias("msg_date")).agg(
        count("*").alias("records"),
        count_if(lateness > 0).alias("out_of_order"),
        count_if(lateness > 30 * MICROS_PER_SECOND).alias("over_30_seconds"),
        count_if(lateness > 3600 * MICROS_PER_SECOND).alias("over_1_hour"),
        F.max(lateness).alias("max_lateness_us"),
    )


def compute_ingest_lag(
    events: DataFrame, event_time_column: str, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Return the ``events`` count, approximate lag percentiles and maximum lag per day of ``msg_ts``."""
    lag = micros_between(col(event_time_column), col("msg_ts"))
    lags = events.select(to_date("msg_ts").alias("msg_date"), lag.alias("lag")).dropna()
    daily_stats = lags.groupBy("msg_date").agg(
        count("*").alias("events"),
        percentile_approx(
            "lag", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
        ).alias("lags"),
        F.max("lag").alias("max_lag_us"),
    )
    percentile_cols = (
        col("lags")[i].alias(f"p{percentile}_lag_us")
        for i, percentile in enumerate(percentiles)
    )
    return daily_stats.select("msg_date", "events", *percentile_cols, "max_lag_us")


def _merge_offset_ranges(ranges: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Merge disjoint offset ranges into one range per group, counting the gaps between them."""
    previous_end = F.lag("next_offset").over(
        Window.partitionBy(*group_columns).orderBy("first_offset")
    )
    ranges_with_gaps = ranges.withColumn("gap", col("first_offset") - previous_end)
    return ranges_with_gaps.groupBy(*group_columns).agg(
        F.sum("rows").alias("rows"),
        F.sum("records").alias("records"),
        F.min("first_offset").alias("first_offset"),
        F.max("next_offset").alias("next_offset"),
        (F.sum("gaps") + count_if(col("gap") > 0)).alias("gaps"),
        F.max(greatest("widest_gap", "gap")).alias("widest_gap"),
    )
