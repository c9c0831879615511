"""Retention and cleanup of bronze table data superseded by later loads."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pydantic import NonNegativeInt
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, desc, expr, regexp_extract, when

from landfall.frames import create_empty_df, small_frame
from landfall.functions.times import time_literal, utc_now
from landfall.settings import Settings
from landfall.storage import escape_glob
from landfall.tables.bronze import STAGING_PREFIX, BronzeTable
from landfall.tables.formats import FILE_FORMATS
from landfall.tables.listing import FILE_COLUMN, list_data_files
from landfall.tables.loads import LOAD_COLUMN, REWRITE_KINDS, Load

_FOLDER_SCHEMA = "folder string"


class RetentionPolicy(Settings):
    """How long superseded data is retained. A limit of 0 is disabled; data expires once it exceeds all enabled limits.

    Only loads that change rows count towards ``versions``, so compaction does not.
    """

    hours: NonNegativeInt = 0
    versions: NonNegativeInt = 0

    @property
    def is_on(self) -> bool:
        return bool(self.hours or self.versions)


class CleanupResult(NamedTuple):
    """The number of expired folders ``removed``, and any ``pending`` cleanup: folders to delete or a statement to run."""

    removed: int = 0
    pending: Sequence[str] = ()
    pending_bytes: int = 0


def plan_expiry(
    table: BronzeTable, retention: RetentionPolicy, now: datetime | None = None
) -> DataFrame:
    """List each expired ``folder`` still in storage, without deleting it. Only superseded rows can expire."""
    may_have_expired_data = retention.is_on and (
        table.current().hidden or len(table.generations()) > 1
    )
    oldest_retained = (
        _find_oldest_retained_version(table.history(), retention, now or utc_now())
        if may_have_expired_data
        else None
    )
    if oldest_retained is None:
        return create_empty_df(table.spark, _FOLDER_SCHEMA)
    return find_superseded_folders(table, table.load(oldest_retained))


def find_superseded_folders(table: BronzeTable, load: Load) -> DataFrame:
    """List each ``folder`` that is not needed by this load's version or any later version."""
    old_generation_paths = [
        (table.generation_folder(generation).path,)
        for generation in table.generations()
        if generation < load.generation
    ]
    folders_df = small_frame(table.spark, old_generation_paths, _FOLDER_SCHEMA)
    if not load.hidden:
        return folders_df
    # Expire a fully superseded load along with its marker, so a long-running stream does not leave a folder per micro-batch.
    files_df = list_data_files(table, load).select(
        LOAD_COLUMN, f"{FILE_COLUMN}.folder", expr(load.is_live).alias("is_live")
    )
    files_df = files_df.distinct().withColumn(
        "stays", bool_or("is_live").over(Window.partitionBy(LOAD_COLUMN))
    )
    load_folder = regexp_extract("folder", rf"(?s).*/{LOAD_COLUMN}=\d+", 0)
    folder = when(col("stays"), col("folder")).otherwise(load_folder)
    return folders_df.union(files_df.filter(~col("is_live")).select(folder).distinct())


def remove_expired_folders(
    table: BronzeTable, retention: RetentionPolicy, now: datetime | None = None
) -> CleanupResult:
    """Run ``remove_folders`` on the folders listed by ``plan_expiry``."""
    return (
        remove_folders(table, plan_expiry(table, retention, now))
        if retention.is_on
        else CleanupResult()
    )


def remove_folders(table: BronzeTable, folders_df: DataFrame) -> CleanupResult:
    """Remove the listed folders that this process wrote. Report the rest as pending, for the storage owner to delete."""
    removed_count, pending = 0, []
    for (path,) in sorted(folders_df.collect()):
        folder = table.location / path.removeprefix(f"{table.location.path}/")
        if _was_written_by_this_process(table, folder.path):
            folder.remove_own()
            removed_count += 1
        else:
            pending.append(folder)
    return CleanupResult(
        removed_count,
        [folder.path for folder in pending],
        sum(folder.total_bytes() for folder in pending),
    )


def find_deletable_folders(
    table: BronzeTable, retention: RetentionPolicy, now: datetime | None = None
) -> list[str]:
    """List expired folders and staging folders orphaned by failed writes.

    A folder that is being written or waiting to be published has a later version than the table and is never listed.
    """
    if not table.exists():
        return []
    next_staging_name = f"{STAGING_PREFIX}{table.current().version + 1:08d}"
    orphaned_paths = [
        (table.location / name).path
        for name in table.location.glob(f"{STAGING_PREFIX}*")
        if name < next_staging_name
    ]
    return (
        sorted(folder for (folder,) in plan_expiry(table, retention, now).collect())
        + orphaned_paths
    )


def count_stored_rows_by_version(table: BronzeTable) -> DataFrame:
    """Count the rows remaining in the data files of each ``version`` as ``rows_left``, regardless of the load markers."""
    current_load = table.current()
    provider, options = FILE_FORMATS[current_load.file_format]
    reader = (
        table.spark.read.format(provider)
        .schema(current_load.schema)
        .options(recursiveFileLookup=True, **options)
    )
    df = reader.load(
        [
            escape_glob(table.generation_folder(generation).path)
            for generation in table.generations()
        ]
    )
    version = regexp_extract(
        df.metadataColumn("_metadata").file_path, rf".*/{LOAD_COLUMN}=(\d+)/", 1
    )
    return df.groupBy(version.cast("long").alias("version")).agg(
        count("*").alias("rows_left")
    )


def _find_oldest_retained_version(
    history_df: DataFrame, retention: RetentionPolicy, now: datetime
) -> int | None:
    """Return the latest version whose predecessors exceed all enabled retention limits, if any."""
    cutoff_versions = []
    if retention.versions:
        recent_df = (
            history_df.filter(~col("kind").isin(*REWRITE_KINDS))
            .orderBy(desc("version"))
            .limit(retention.versions)
        )
        cutoff_versions += recent_df.agg(
            when(count("*") == retention.versions, F.min("version"))
        ).first()
    if retention.hours:
        exceeds_max_age = col("written_at") < time_literal(
            now - timedelta(hours=retention.hours)
        )
        cutoff_versions += (
            history_df.filter(exceeds_max_age).agg(F.max("version")).first()
        )
    return None if None in cutoff_versions else min(cutoff_versions)


def _was_written_by_this_process(table: BronzeTable, path: str) -> bool:
    """Check ownership per load, since other processes may have added loads to a generation that this process created."""
    generation_name, *subfolders = path.removeprefix(f"{table.location.path}/").split(
        "/"
    )
    generation = table.location / generation_name
    load_names = subfolders[:1] or generation.glob("*")
    return (bool(subfolders) or generation.was_made_here()) and all(
        (generation / name).was_made_here() for name in load_names
    )
