"""Running aggregates over ordered rows, without shuffling all rows of a key to one task.

A window partitioned by key sorts each key in a single task. Here a key's rows are first split into contiguous
*slices*. Windows are evaluated within each slice, and only a small summary of each slice is propagated to the others.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    desc,
    greatest,
    lead,
    least,
    max_by,
    row_number,
    spark_partition_id,
    struct,
)

from landfall.functions.columns import alias_columns, quoted_cols
from landfall.workspace import materialize

SLICE_COLUMN = "_slice"


class RunningAggregate(NamedTuple):
    """``F.sum``, ``F.min`` or ``F.max`` of a value over the rows strictly before, or strictly after, the current row."""

    aggregate: Callable[[Column], Column]
    value: Column
    after: bool = False

    def over(
        self, value: Column, partition_by: Sequence[str], order: Sequence[str]
    ) -> Column:
        """Return the aggregate as a window expression."""
        # An unbounded-following frame is evaluated in quadratic time, so reverse the sort order instead.
        sort_cols = [desc(name) if self.after else asc(name) for name in order]
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return self.aggregate(value).over(window)

    def combine(self, left: Column, right: Column) -> Column:
        """Merge two partial aggregates, either of which may be null if it covers no rows."""
        if self.aggregate is F.sum:
            return coalesce(left + right, left, right)
        return {F.min: least, F.max: greatest}[self.aggregate](left, right)


def assign_range_slices(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition rows into roughly equal slices regardless of key skew. Each evaluation resamples the boundaries."""
    return df.repartitionByRange(*key, *order).withColumn(
        SLICE_COLUMN, spark_partition_id()
    )


def materialize_range_slices(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Materialize ``assign_range_slices`` so that every evaluation sees the same slice boundaries."""
    return materialize(assign_range_slices(df, key, order))


def with_running_aggregates(
    sliced_df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per non-null key. Each is null when there are no preceding (or following) rows."""
    slice_totals = {}
    carry_cols = {}
    running_cols = {}
    for name, agg in aggregates.items():
        slice_totals[name] = agg.aggregate(agg.value)
        carry_cols[f"_carried_{name}"] = agg.over(col(name), key, [SLICE_COLUMN])
        running_cols[name] = agg.combine(
            agg.over(agg.value, [*key, SLICE_COLUMN], order), col(f"_carried_{name}")
        )
    summaries = (
        sliced_df.groupBy(*key, SLICE_COLUMN)
        .agg(*alias_columns(slice_totals))
        .select(*key, SLICE_COLUMN, *alias_columns(carry_cols))
    )
    return (
        sliced_df.join(summaries, [*key, SLICE_COLUMN])
        .withColumns(running_cols)
        .drop(SLICE_COLUMN, *carry_cols)
    )


def with_preceding_values(
    sliced_df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value_column: str,
    window_size: int,
) -> DataFrame:
    """Add ``preceding``, an array of the non-null values from up to ``window_size`` rows immediately before each row.

    Most rows need only their own slice. The first rows of a slice use a window over the head and tail of every slice.
    """
    slice_window = Window.partitionBy(*key, SLICE_COLUMN).orderBy(*order)
    windowed_df = sliced_df.withColumns(
        {
            "preceding": collect_list(value_column).over(
                slice_window.rowsBetween(-window_size, -1)
            ),
            "_is_head": row_number().over(slice_window) <= window_size,
            "_is_tail": lead(SLICE_COLUMN, window_size).over(slice_window).isNull(),
        }
    )
    cross_slice_window = (
        Window.partitionBy(*key).orderBy(*order).rowsBetween(-window_size, -1)
    )
    head_df = (
        windowed_df.filter(col("_is_head") | col("_is_tail"))
        .withColumn("preceding", collect_list(value_column).over(cross_slice_window))
        .filter("_is_head")
    )
    return (
        windowed_df.filter(~col("_is_head"))
        .union(head_df)
        .drop(SLICE_COLUMN, "_is_head", "_is_tail")
    )


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``, nulls lowest. Uses an aggregation so hot keys are reduced map-side."""
    latest_row = max_by(struct(*quoted_cols(df.columns)), struct(*quoted_cols(order)))
    return df.groupBy(quoted_cols(key)).agg(latest_row.alias("_row")).select("_row.*")
