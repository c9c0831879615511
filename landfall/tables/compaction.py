"""Compaction of the small files produced by frequent appends and upserts."""

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    array_sort,
    ceil,
    col,
    collect_list,
    count,
    expr,
    when,
    zeroifnull,
)

from landfall.errors import StorageError
from landfall.functions.columns import quoted_cols
from landfall.operators.ordered import get_latest_per_key
from landfall.session import session_settings
from landfall.tables.bronze import BronzeTable
from landfall.tables.listing import FILE_COLUMN, live_files
from landfall.tables.loads import (
    LOAD_COLUMN,
    Load,
    build_or_predicate,
    build_partition_predicate,
    build_partition_key_expr,
)

TARGET_FILE_BYTES = 128 * 1024 * 1024
_SPLITS_PER_FILE = 4
_SCANS_PER_LOAD = 64


def compact(table: BronzeTable, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Compact each partition's small files into files of about ``target_bytes``. Returns the number of rows written.

    The table's contents do not change. The old files are replaced only after the row counts are verified to match.
    If the table has pending changes, only those are compacted.
    """
    load = table.current()
    if load.pending:
        return _compact_pending_changes(table, load)
    stored_df = table.stored_rows(load)
    partitions = _find_fragmented_partitions(table, target_bytes)
    rows_written = 0

    # There may be thousands of partitions that each fit in one file, so compact them with a single scan and shuffle.
    if small_partitions := [
        partition for partition in partitions if partition.target_files == 1
    ]:
        small_files_df = stored_df.filter(
            _build_compaction_predicate(load, small_partitions)
        )
        repartitioned_df = small_files_df.repartition(
            len(small_partitions), *quoted_cols(load.partition_by)
        )
        rows_written += _replace(
            table,
            _build_compaction_predicate(load, small_partitions),
            repartitioned_df,
            small_files_df.count(),
        )

    # Scan each larger partition separately and coalesce its input splits into the output files to avoid a shuffle.
    large_partitions = [
        partition for partition in partitions if partition.target_files > 1
    ]
    settings = {
        "spark.sql.files.maxPartitionBytes": str(target_bytes // _SPLITS_PER_FILE),
        # Each task writes a single partition, so there is no need to sort its rows by partition.
        "spark.sql.maxConcurrentOutputFileWriters": "2",
    }
    for start in range(0, len(large_partitions), _SCANS_PER_LOAD):
        batch = large_partitions[start : start + _SCANS_PER_LOAD]
        scans = (
            stored_df.filter(_build_compaction_predicate(load, [partition])).coalesce(
                partition.target_files
            )
            for partition in batch
        )
        predicate = _build_compaction_predicate(load, batch)
        with session_settings(table.spark, settings):
            rows_written += _replace(
                table,
                predicate,
                reduce(DataFrame.union, scans),
                stored_df.filter(predicate).count(),
            )
    return rows_written


def _find_fragmented_partitions(table: BronzeTable, target_bytes: int) -> list[Row]:
    """Find partitions whose small-file directories (average file under half the target) would fit in fewer files."""
    partition_key = expr(build_partition_key_expr(table.current().partition_by)).alias(
        "partition"
    )
    size_aggs = count("*").alias("files"), F.sum(f"{FILE_COLUMN}.length").alias("bytes")
    dir_stats_df = live_files(table).groupBy(partition_key, LOAD_COLUMN).agg(*size_aggs)
    is_small = col("bytes") / col("files") < target_bytes / 2
    load_version = col(LOAD_COLUMN)
    partition_stats_df = dir_stats_df.groupBy("partition").agg(
        F.sum(when(is_small, col("files"))).alias("files"),
        ceil(F.sum(when(is_small, col("bytes"))) / target_bytes).alias("target_files"),
        F.min(when(is_small, load_version)).alias("first_load"),
        array_sort(collect_list(when(~is_small, load_version))).alias("large_loads"),
    )
    # Start just after a large-file load: the predicate then stays the same until the next one and is stored only once.
    earlier_large_loads = F.filter(
        "large_loads", lambda version: version < col("first_load")
    )
    bounds = {
        "first_load": zeroifnull(array_max(earlier_large_loads) + 1),
        "large_loads": array_except("large_loads", earlier_large_loads),
    }
    return (
        partition_stats_df.filter("files > target_files").withColumns(bounds).collect()
    )


def _build_compaction_predicate(load: Load, partitions: list[Row]) -> str:
    """Build a SQL predicate matching the small-file directories of the given partitions."""
    keys_by_load_filter = defaultdict(list)
    for partition in partitions:
        exclusions = "".join(
            f" AND {LOAD_COLUMN} != {version}" for version in partition.large_loads
        )
        keys_by_load_filter[
            f"{LOAD_COLUMN} >= {partition.first_load}{exclusions}"
        ].append(partition.partition)
    return build_or_predicate(
        [
            f"{load_filter} AND {build_partition_predicate(load.partition_by, keys)}"
            for load_filter, keys in keys_by_load_filter.items()
        ]
    )


def _replace(
    table: BronzeTable, predicate: str, rows: DataFrame, expected_count: int
) -> int:
    load = table.stage(rows.drop(LOAD_COLUMN), arrange=False)
    if load.rows != expected_count:
        raise StorageError(
            f"compaction wrote {load.rows} of {expected_count} rows, so the old files stay in use"
        )
    return table.publish(load, "compaction", hides=predicate).rows


def _compact_pending_changes(table: BronzeTable, load: Load) -> int:
    """Deduplicate the pending changes to the latest per key and rewrite them as a single load."""
    key, order_by, first_load, *_ = load.pending
    if load.version <= first_load or load.kind == "compaction":
        return 0
    predicate = f"{LOAD_COLUMN} >= {first_load}"
    latest_df = get_latest_per_key(
        table.stored_rows(load).filter(predicate), key, [*order_by, LOAD_COLUMN]
    )
    return table.publish(
        table.stage(latest_df.drop(LOAD_COLUMN)), "compaction", hides=predicate
    ).rows
