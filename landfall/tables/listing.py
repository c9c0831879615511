"""Bronze table file listings as DataFrames, used to plan compaction, backfills and expiration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    length,
    lit,
    nullif,
    regexp_extract,
    replace,
    split,
    struct,
    substr,
    substring_index,
    url_decode,
)

from landfall.storage import escape_glob
from landfall.tables.bronze import BronzeTable
from landfall.tables.loads import LOAD_COLUMN, Load

FILE_COLUMN = "_file"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def list_data_files(table: BronzeTable, load: Load) -> DataFrame:
    """List the data files in a load's generation up to that load, including superseded ones, without opening them.

    ``FILE_COLUMN`` holds each file's ``path``, ``folder`` and ``length``. The rest are the load and partition columns.
    """
    base_path = table.generation_folder(load.generation).path
    files_df = (
        table.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(escape_glob(base_path))
    )
    path_segments = split(substr("path", length(lit(base_path)) + 2), "/")

    def parse_partition_value(depth: int, name: str) -> Column:
        escaped = nullif(
            substring_index(path_segments[depth], "=", -1), lit(_NULL_PARTITION)
        )
        decoded = url_decode(replace(escaped, lit("+"), lit("%2B")))
        return decoded.cast(load.stored_schema[name].dataType).alias(name)

    file_metadata = struct(
        "path", regexp_extract("path", "(?s)(.*)/", 1).alias("folder"), "length"
    ).alias(FILE_COLUMN)
    partition_values = [
        parse_partition_value(0, LOAD_COLUMN),
        *(
            parse_partition_value(depth, name)
            for depth, name in enumerate(load.partition_by, start=2)
        ),
    ]
    return files_df.select(file_metadata, *partition_values).filter(
        col(LOAD_COLUMN) <= load.version
    )


def live_files(table: BronzeTable) -> DataFrame:
    """Return the files from ``list_data_files`` that make up the current table version."""
    load = table.current()
    return list_data_files(table, load).filter(load.is_live)
