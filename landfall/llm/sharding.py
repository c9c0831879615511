"""Hilbert curve sharding, which lets a filter on any clustering column skip most files.

Each dimension is quantised into cells with roughly equal row counts. Rows are sorted by their cell's Hilbert index and
split into contiguous ranges. Consecutive indices are always adjacent cells, so each range covers a compact region.
Everything is implemented with DataFrame expressions.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    floor,
    get,
    greatest,
    least,
    lit,
    struct,
    transform,
    when,
)

from landfall.functions.columns import quoted_cols, bucketize, quoted_col
from landfall.llm.rows import (
    RankedRows,
    rank_globally,
    releasing_shuffles,
    temp_column_name,
    store,
)
from landfall.operators.ordered import (
    SLICE_COLUMN,
    RunningAggregate,
    materialize_range_slices,
    with_running_aggregates,
)
from landfall.storage import escape_glob

CELL_BITS = 8


def assign_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    *,
    tie_breakers: Sequence[str] = ("doc_id",),
    law: Literal["rows", "bytes"] = "rows",
    size_column: str = "size",
    cell_bits: int = CELL_BITS,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot`` (the consecutive, zero-based row number within the shard).

    ``law`` selects the balancing strategy. With ``rows``, shard row counts differ by at most one. With ``bytes``, each
    shard's sum of ``size_column`` is within one row's size of the mean; null and negative sizes count as 0. Some shards
    are empty if there are too few rows.

    Dimensions can have any orderable type, and nulls go to the lowest cell. Rows within a cell are sorted by
    ``tie_breakers``, which also spreads a skewed cell across tasks and shards. Rows that still tie get consecutive
    slots.
    """
    if (
        shards < 1
        or law not in ("rows", "bytes")
        or not 0 < cell_bits * len(dimensions) < 64
    ):
        raise ValueError(
            "sharding needs at least one shard, the law 'rows' or 'bytes', and 1 to 63 bits of cells"
        )
    index_column = temp_column_name("curve")
    cells = array(*(_quantile_cell(rows, name, cell_bits) for name in dimensions))
    indexed = rows.withColumn(
        index_column, hilbert_index(cells, len(dimensions), cell_bits)
    )
    ranked = rank_globally(indexed, [col(index_column), *quoted_cols(tie_breakers)])

    if law == "rows":
        boundaries = [-(-shard * ranked.count // shards) for shard in range(shards)]
    else:
        boundaries = _shard_boundaries_by_size(ranked, size_column, shards)
    start_ranks = lit(boundaries).cast("array<long>")
    shard = bucketize(ranked.rank, start_ranks, shards) - 1
    shard_columns = {
        "curve_index": col(index_column),
        "shard": shard,
        "slot": ranked.rank - get(start_ranks, shard),
    }
    passthrough_columns = [
        name for name in rows.columns if name.lower() not in shard_columns
    ]
    return ranked.rows.withColumns(shard_columns).select(
        *quoted_cols(passthrough_columns), *shard_columns
    )


def write_shards(
    rows: DataFrame, path: str, dimensions: Sequence[str], shards: int, **options
) -> DataFrame:
    """Write the output of ``assign_shards`` as Parquet partitioned by shard, then read it back.

    Each file is sorted by slot, so readers can skip it using its footer's min/max statistics. ``path`` must not exist.
    """
    sharded = assign_shards(rows, dimensions, shards, **options)
    with releasing_shuffles(sharded):
        sharded.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(path)
    return (
        rows.sparkSession.read.schema(sharded.schema)
        .parquet(escape_glob(path))
        .select(quoted_cols(sharded.columns))
    )


def get_shard_ranges(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return the ``min`` and ``max`` of each dimension per ``shard``, for shard pruning."""
    ranges = (
        struct(
            F.min(quoted_col(name)).alias("min"), F.max(quoted_col(name)).alias("max")
        )
        for name in dimensions
    )
    return sharded.groupBy("shard").agg(
        *(column.alias(name) for column, name in zip(ranges, dimensions, strict=True))
    )


def hilbert_index(cells: Column, num_dimensions: int, bits: int) -> Column:
    """Compute the Hilbert index of an array of cell coordinates, each less than ``2**bits``.

    Uses the transform from Skilling, "Programming the Hilbert curve" (2004). Starting at the most significant bit, the
    lower bits are inverted or swapped between axes. Interleaving the axes then gives the index in Gray code.
    """

    def build_steps(levels: range) -> Column:
        pairs = (
            (lit(1 << level).cast("long"), lit(axis))
            for level in levels
            for axis in range(num_dimensions)
        )
        return array(*(struct(*pair) for pair in pairs)).cast(
            "array<struct<bit long, axis int>>"
        )

    def is_bit_set(axes: Column, step: Column) -> Column:
        return get(axes, step.axis).bitwiseAND(step.bit) != 0

    def invert_or_swap(axes: Column, step: Column) -> Column:
        low_mask = step.bit - 1
        swap_mask = get(axes, 0).bitwiseXOR(get(axes, step.axis)).bitwiseAND(low_mask)
        inverted = transform(
            axes,
            lambda value, i: when(i == 0, value.bitwiseXOR(low_mask)).otherwise(value),
        )
        swapped = transform(
            axes,
            lambda value, i: when(
                (i == 0) | (i == step.axis), value.bitwiseXOR(swap_mask)
            ).otherwise(value),
        )
        return when(is_bit_set(axes, step), inverted).otherwise(swapped)

    def decode_gray_code(axes: Column) -> Column:
        def append_bit(index: Column, step: Column) -> Column:
            return index * 2 + (index % 2).bitwiseXOR(
                is_bit_set(axes, step).cast("long")
            )

        return aggregate(
            build_steps(range(bits - 1, -1, -1)), lit(0).cast("long"), append_bit
        )

    return aggregate(
        build_steps(range(bits - 1, 0, -1)),
        cells.cast("array<long>"),
        invert_or_swap,
        decode_gray_code,
    )


def _quantile_cell(rows: DataFrame, dimension: str, bits: int) -> Column:
    """Map each value to a cell by its exact quantile. One boundary per cell is collected to the driver."""
    counts = (
        rows.groupBy(quoted_col(dimension).alias("value"))
        .agg(count("*").alias("rows"))
        .dropna()
    )
    counts, totals = store(counts, rows=F.sum("rows"))
    cumulative_counts = with_running_aggregates(
        materialize_range_slices(counts, [], ["value"]),
        [],
        ["value"],
        below=RunningAggregate(F.sum, col("rows")),
    )
    quantile = (coalesce("below", lit(0)) + col("rows") / 2) / (totals["rows"] or 1)
    bounds = sorted(
        cumulative_counts.groupBy(floor(quantile * (1 << bits)).alias("cell"))
        .agg(F.min("value"))
        .collect()
    )
    lower_bounds = array(
        *(lit(value).cast(counts.schema["value"].dataType) for _, value in bounds)
    )
    cells = lit([0, *(cell for cell, _ in bounds)])
    return (
        get(cells, bucketize(quoted_col(dimension), lower_bounds, len(bounds)))
        if bounds
        else lit(0)
    )


def _shard_boundaries_by_size(
    ranked: RankedRows, size_column: str, shards: int
) -> list[int]:
    """Return each shard's start rank, splitting the bytes evenly and assigning rows by their starting byte offset."""
    size = greatest(quoted_col(size_column).cast("long"), lit(0))
    sizes = ranked.rows.select(
        ranked.run.alias(SLICE_COLUMN), ranked.rank.alias("rank"), size.alias("size")
    )
    total_size = sizes.agg(F.sum("size")).first()[0] or 1
    offsets = with_running_aggregates(
        sizes, [], ["rank"], before=RunningAggregate(F.sum, col("size"))
    )
    shard = least(
        floor(coalesce("before", lit(0)) / total_size * shards), lit(shards - 1)
    )
    start_rank_by_shard = dict(offsets.groupBy(shard).agg(F.min("rank")).collect())
    boundaries = [ranked.count]
    for shard_id in reversed(range(shards)):
        boundaries.append(start_rank_by_shard.get(shard_id, boundaries[-1]))
    return boundaries[:0:-1]
