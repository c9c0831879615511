"""Joins that keep tasks balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from landfall.functions.columns import quoted_cols, quoted_col
from landfall.workspace import materialize_with_metrics

PAIRS_PER_TASK = 5_000_000
_KEY_HASH = "_key_hash"


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    may_broadcast: bool = True,
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a skewed join only if both sides come directly from the join's own shuffles and nothing downstream
    relies on its partitioning. Aggregating by the same key before or after silently prevents this. Adding the key's
    hash to the join keys gives the join its own partitioning. A side that turns out to be small is still broadcast.

    Every broadcast is collected on the driver first. Disable ``may_broadcast``, here and in the other joins, for
    DataFrames that are joined repeatedly in a loop.
    """
    left, right = _with_key_hash(left, right, on)
    return left.join(
        _apply_join_hint(right, may_broadcast), [*on, _KEY_HASH], how
    ).drop(_KEY_HASH)


def semi_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    *,
    unique: bool = False,
    may_broadcast: bool = True,
) -> DataFrame:
    """Return ``left`` rows with a null-safe key match in ``right``. Set ``unique`` if ``right`` has no duplicate keys."""
    return _filter_by_key(left, right, key, "left_semi", unique, may_broadcast)


def anti_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], *, unique: bool = False
) -> DataFrame:
    """Return ``left`` rows with no key match in ``right``; the complement of ``semi_join``."""
    return _filter_by_key(left, right, key, "left_anti", unique)


def with_group_size(df: DataFrame, key: Sequence[str], output_column: str) -> DataFrame:
    """Add the row count for each non-null key. Uses a join because a window would sort a hot key in a single task."""
    return skew_join(
        df, df.groupBy(quoted_cols(key)).agg(count("*").alias(output_column)), key
    )


def count_rows_per_join_key(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return ``left_rows``, ``right_rows`` and the join's output row count (``pairs``) per join key."""
    is_left = col("is_left")
    tagged_keys = left.select(*on, lit(True).alias("is_left")).union(
        right.select(*on, lit(False))
    )
    key_counts = tagged_keys.groupBy(*on).agg(
        count_if(is_left).alias("left_rows"), count_if(~is_left).alias("right_rows")
    )
    return key_counts.withColumn(
        "pairs", col("left_rows").cast("double") * col("right_rows")
    )


def spread_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    pairs_per_task: int = PAIRS_PER_TASK,
    *,
    may_broadcast: bool = True,
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys to distribute the output across tasks.

    AQE sees only a join's input sizes, but a key with few rows can still produce a huge output. Rows are therefore
    counted per key first, and each hot key's cross product is split into a grid of tiles handled by different tasks.
    """
    hashed_left, hashed_right = _with_key_hash(left, right, on)
    num_tiles = ceil(greatest("pairs", "left_rows", "right_rows") / pairs_per_task)
    # Square tiles minimize input row replication.
    aspect_ratio = greatest("left_rows", lit(1)) / greatest("right_rows", lit(1))
    grid_rows = least(num_tiles, ceil(sqrt(num_tiles * aspect_ratio)))
    hot_keys = count_rows_per_join_key(hashed_left, hashed_right, [_KEY_HASH]).filter(
        num_tiles > 1
    )
    grid_shapes = hot_keys.select(
        _KEY_HASH,
        grid_rows.alias("_row_count"),
        ceil(num_tiles / grid_rows).alias("_column_count"),
    )
    grids, metrics = materialize_with_metrics(
        grid_shapes, tiles=F.sum(col("_row_count") * col("_column_count"))
    )
    if not metrics["tiles"]:
        return skew_join(left, right, on, may_broadcast=may_broadcast)

    num_partitions = max(
        metrics["tiles"],
        int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    salted_key = [*on, "_row", "_column"]
    salted_left = _salt_and_replicate(
        hashed_left, grids, own="_row", other="_column"
    ).repartition(num_partitions, *salted_key)
    salted_right = _salt_and_replicate(
        hashed_right, grids, own="_column", other="_row"
    ).repartition(num_partitions, *salted_key)
    return salted_left.join(
        _apply_join_hint(salted_right, may_broadcast), salted_key
    ).drop("_row", "_column")


def _apply_join_hint(df: DataFrame, may_broadcast: bool) -> DataFrame:
    """Add a merge hint unless broadcasting is allowed. Hinting one side prevents either side from being broadcast."""
    return df if may_broadcast else df.hint("merge")


def _salt_and_replicate(
    df: DataFrame, grids: DataFrame, own: str, other: str
) -> DataFrame:
    """Salt each row along the ``own`` axis of its key's grid and replicate it along the ``other`` axis."""
    num_salts = coalesce(f"{own}_count", lit(1))
    num_replicas = coalesce(f"{other}_count", lit(1))
    return (
        df.join(grids, _KEY_HASH, "left")
        .withColumn(own, pmod(xxhash64(*quoted_cols(df.columns)), num_salts))
        .withColumn(other, explode(sequence(lit(0), num_replicas - 1)))
        .drop(*grids.columns)
    )


def _with_key_hash(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add a key hash to both sides using the left side's types, as equal values of different types hash differently."""
    left_types = {field.name.lower(): field.dataType for field in left.schema}
    key_hash = xxhash64(
        *(quoted_col(name).try_cast(left_types[name.lower()]) for name in on)
    )
    return left.withColumn(_KEY_HASH, key_hash), right.withColumn(_KEY_HASH, key_hash)


def _filter_by_key(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str,
    unique: bool,
    may_broadcast: bool = True,
) -> DataFrame:
    right_keys = right.select(quoted_cols(key))
    left, right_keys = _with_key_hash(
        left, right_keys if unique else right_keys.distinct(), key
    )
    aliases = {name: f"_other_{i}" for i, name in enumerate([*key, _KEY_HASH])}
    join_conditions = [
        quoted_col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    return left.join(
        _apply_join_hint(right_keys.toDF(*aliases.values()), may_broadcast),
        join_conditions,
        how,
    ).drop(_KEY_HASH)
