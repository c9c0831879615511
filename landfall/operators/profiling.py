"""Single-pass profiling of large tables, using sketches whose size is independent of the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    unix_date,
    when,
    xxhash64,
)

from landfall.functions.columns import quoted_col

# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
_TRACKED_PER_REPORTED_KEY = 25


def distinct_sketch(column: Column) -> Column:
    """Build a mergeable HyperLogLog sketch of the non-null values in a column of any hashable type."""
    return hll_sketch_agg(when(column.isNotNull(), xxhash64(column)), _HLL_BITS)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the exact ``row_count`` and ``null_count``, plus a ``distinct_estimate``, for each column."""
    profiles = (
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(quoted_col(name))).alias("null_count"),
            hll_sketch_estimate(distinct_sketch(quoted_col(name))).alias(
                "distinct_estimate"
            ),
        )
        for name in df.columns
    )
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def compute_split_bounds(df: DataFrame, column: str, ranges: int) -> DataFrame:
    """Compute the boundaries that split a column into ``ranges`` ranges with roughly equal row counts.

    Returns the ``upper_bound`` of every range except the last, or no rows if the column has no non-null values.
    """
    split_col = quoted_col(column)
    summary_df = df.agg(
        percentile_approx(
            split_col, [i / ranges for i in range(1, ranges)], QUANTILE_ACCURACY
        ).alias("bounds"),
        count(split_col).alias("value_count"),
        count_if(split_col.isNull()).alias("null_count"),
    )
    bounds_df = summary_df.select(
        posexplode("bounds").alias("position", "upper_bound"),
        "value_count",
        "null_count",
    )
    return bounds_df.select(
        (col("position") + 1).alias("cut_no"),
        "upper_bound",
        "value_count",
        "null_count",
    )


def find_hot_keys(
    df: DataFrame, group_by: Sequence[str], key: Column, share: float
) -> DataFrame:
    """Find the keys that account for at least ``share`` of each group's rows, ignoring null keys.

    Returns each ``key`` with its approximate row count (``estimate``) and the group's row count (``total``).

    The sketch tracks enough keys to keep the error below ``share / 10``, and the reporting threshold is
    ``0.75 * share``. As a result, every key at or above ``share`` is reported, and none below ``share / 2`` is.
    """
    max_hot_keys = round(2 / share)
    max_tracked_keys = _TRACKED_PER_REPORTED_KEY * max_hot_keys
    top_keys = call_function(
        "approx_top_k", col("key"), lit(max_hot_keys), lit(max_tracked_keys)
    )
    return (
        df.select(*group_by, key.alias("key"))
        .dropna(subset=["key"])
        .groupBy(*group_by)
        .agg(top_keys.alias("keys"), count("*").alias("total"))
        .select(*group_by, inline("keys").alias("key", "estimate"), "total")
        .filter(col("estimate") >= 0.75 * share * col("total"))
    )


def summarize_loads(df: DataFrame, load_date: Column, column: str) -> DataFrame:
    """Return each daily load's row count and a ``sketch`` of one column, to store for ``roll_up_distinct_counts``."""
    return df.groupBy(load_date.alias("load_date")).agg(
        lit(column).alias("column_name"),
        count("*").alias("rows"),
        distinct_sketch(quoted_col(column)).alias("sketch"),
    )


def roll_up_distinct_counts(summaries_df: DataFrame) -> DataFrame:
    """Estimate distinct counts per column and load date for the ``day``, trailing ``week`` and running ``total``.

    The window holds one sketch per day, regardless of how many rows were loaded.
    """
    window = Window.partitionBy("column_name").orderBy(unix_date("load_date"))

    def roll_up(start: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg("sketch").over(window.rangeBetween(start, 0))
        )

    counts = {
        "day": hll_sketch_estimate("sketch"),
        "week": roll_up(-6),
        "total": roll_up(Window.unboundedPreceding),
    }
    return summaries_df.withColumns(counts).drop("sketch")
