"""Full loads: overwrites, appends, bootstrapping, catalog registration and retention."""

import logging
from datetime import date, datetime, timedelta
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    element_at,
    input_file_name,
    lit,
    split,
    to_date,
)

from landfall.errors import InvalidJobError, TableExistsError
from landfall.frames import small_frame
from landfall.functions.times import with_ingested_at
from landfall.operators.profiling import profile_columns
from landfall.plans.batch import run_batch, sharing_source
from landfall.plans.destinations import open_destination
from landfall.plans.runner import outcomes_to_dataframe, run_job_files
from landfall.queries.inputs import WEEK_3, committed_before, read_snapshots, read_table
from landfall.queries.lake import ScratchLake
from landfall.queries.loads import JOBS_DIR
from landfall.storage import Location
from landfall.tables.bronze import BronzeTable
from landfall.tables.catalog import CHANGE_FEED_PROPERTY, CatalogEntry
from landfall.tables.retention import (
    RetentionPolicy,
    remove_expired_folders,
    count_stored_rows_by_version,
)
from landfall.workspace import materialize

log = logging.getLogger(__name__)


def snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registered accounts table after overwriting it with each snapshot and cleaning up obsolete files."""
    lake = ScratchLake(spark, data_dir, "accounts")
    for day in _get_snapshot_dates(spark, data_dir):
        job = lake.job(
            JOBS_DIR / "accounts.yaml", extract=_snapshot_date_predicate(day)
        )
        run_batch(spark, job, at=_start_of_day(day))
    return lake.read(job)


def snapshot_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registered history table after appending every snapshot, then the latest again an hour later."""
    lake = ScratchLake(spark, data_dir, "accounts_history")
    days = _get_snapshot_dates(spark, data_dir)
    for run_time in [
        *map(_start_of_day, days),
        _start_of_day(days[-1]) + timedelta(hours=1),
    ]:
        job = lake.job(
            JOBS_DIR / "accounts_history.yaml",
            extract=_snapshot_date_predicate(run_time.date()),
        )
        run_batch(spark, job, at=run_time)
    return lake.read(job)


def snapshot_query_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an inline SQL summary by ship date and account after a second run overwrites the first."""
    lake = ScratchLake(spark, data_dir, "shipment_summary")
    for cutoff in (WEEK_3, None):
        job = lake.job(
            JOBS_DIR / "shipment_summary.yaml", visible=committed_before(cutoff)
        )
        run_batch(spark, job)
    return lake.read(job)


def write_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the revisions through Parquet, ORC and JSON tables. All three copies must be equal."""
    lake = ScratchLake(spark, data_dir, "shipments")
    copies = []
    with sharing_source(spark, lake.job(JOBS_DIR / "shipments_copy.yaml")):
        for file_format in ("parquet", "orc", "json"):
            job = lake.job(JOBS_DIR / "shipments_copy.yaml", file_format=file_format)
            run_batch(spark, job)
            copies.append(
                lake.read(job).select(lit(file_format).alias("file_format"), "*")
            )
    return reduce(DataFrame.union, copies)


def write_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two bootstrapped tables after a second write is skipped (``ignore``) or rejected (``errorifexists``)."""
    lake = ScratchLake(spark, data_dir, "accounts")
    days = _get_snapshot_dates(spark, data_dir)
    targets = []
    for mode, days_to_load in {
        "ignore": (days[0], days[-1]),
        "errorifexists": (days[-1], days[0]),
    }.items():
        for day in days_to_load:
            job = lake.job(
                JOBS_DIR / "accounts_copy.yaml",
                mode=mode,
                extract=_snapshot_date_predicate(day),
            )
            try:
                run_batch(spark, job)
            except TableExistsError as exc:
                log.warning("the extract of %s was refused: %s", day, exc)
        targets.append(lake.read(job).select(lit(mode).alias("write_mode"), "*"))
    return reduce(DataFrame.union, targets)


def write_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a table after appending all snapshots twice. Append mode does not deduplicate."""
    table = ScratchLake(spark, data_dir, "accounts").table("accounts")
    for _ in range(2):
        table.write(read_table(spark, data_dir, "account_snapshots"), "append")
    return table.read()


def write_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a table of all snapshots with the latest one, also dropping partitions absent from that snapshot."""
    snapshots = read_snapshots(spark, data_dir)
    table = ScratchLake(spark, data_dir, "accounts").table(
        "accounts", partition_by=["renewal_date"]
    )
    for df in (snapshots.rows, snapshots.extract(-1)):
        table.write(df, "overwrite")
    return table.read()


def write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all revisions partitioned by ship date and return the row count per partition directory."""
    table = ScratchLake(spark, data_dir, "shipments").table(
        "shipments", partition_by=["ship_date"]
    )
    table.write(read_table(spark, data_dir, "shipment_revisions"))
    with_folder = table.read().withColumn(
        "folder", element_at(split(input_file_name(), "/"), -2)
    )
    return with_folder.groupBy("folder", "ship_date").agg(count("*").alias("revisions"))


def bronze_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all revisions into a bronze table and read it back using only its path."""
    lake = ScratchLake(spark, data_dir, "shipments")
    job = lake.job(JOBS_DIR / "shipments_copy.yaml")
    run_batch(spark, job)
    return BronzeTable(spark, job.target.path).read()


def stamped_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all account rows with ``Ingested_At`` set to Spark's current timestamp, as in a snapshot job."""
    return with_ingested_at(read_table(spark, data_dir, "account_snapshots"))


def register_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all snapshots through a catalog table first registered when only the oldest had been loaded."""
    columns = read_table(spark, data_dir, "account_snapshots").columns
    return _register_snapshots(spark, data_dir).read().select(columns)


def register_and_tag_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registered snapshot table's tags after updating them with its current statistics."""
    entry = _register_snapshots(spark, data_dir)
    row_count, latest_date = (
        entry.read().agg(count("*"), F.max("snapshot_date")).first()
    )
    entry.set_tags(
        {
            "stage": "bronze",
            "note": "o'k",
            "row_count": str(row_count),
            "newest": str(latest_date or ""),
        }
    )
    return entry.tags()


def set_table_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registered snapshot table's tags after adding per-column null counts for catalog users."""
    entry = _register_snapshots(spark, data_dir)
    profile = profile_columns(entry.read()).collect()
    entry.set_tags(
        {f"nulls.{column.column_name}": str(column.null_count) for column in profile}
    )
    return entry.tags()


def create_with_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a table of all revisions and return the tags and change feed flag set at registration."""
    lake = ScratchLake(spark, data_dir, "shipments")
    table = lake.table("shipments")
    entry = CatalogEntry(spark, lake.table_name)
    load = table.write(read_table(spark, data_dir, "shipment_revisions"))
    entry.register(
        table, {"owner": "ingest", "first_load_rows": str(load.rows)}, change_feed=True
    )
    return entry.tags().withColumn(
        "change_feed", lit(entry.properties()[CHANGE_FEED_PROPERTY] == "true")
    )


def snapshot_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows still stored for each snapshot under three-hour and three-version retention policies."""
    lake = ScratchLake(spark, data_dir, "accounts")
    snapshots = read_snapshots(spark, data_dir)
    days = snapshots.versions or [date.today()]
    reports = []
    for policy, retention in {
        "hours": RetentionPolicy(hours=3),
        "versions": RetentionPolicy(versions=3),
    }.items():
        table = lake.table(policy)
        for index, day in enumerate(days):
            table.write(snapshots.extract(index), "overwrite", at=_start_of_day(day))
        versions = materialize(
            table.history().withColumnRenamed("rows", "rows_written")
        )
        remove_expired_folders(
            table, retention, now=_start_of_day(days[-1]) + timedelta(hours=2)
        )
        retained = table.history().select("version", lit(False).alias("expired"))
        report = versions.join(retained, "version", "left").join(
            count_stored_rows_by_version(table), "version", "left"
        )
        reports.append(
            report.fillna({"expired": True, "rows_left": 0}).withColumn(
                "policy", lit(policy)
            )
        )
    return (
        reduce(DataFrame.union, reports)
        .filter(col("rows_written") > 0)
        .select(
            "policy",
            to_date("written_at").alias("snapshot_date"),
            "rows_written",
            "expired",
            "rows_left",
        )
    )


def transactional_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cleanup status per retention setting and transactional target format after loading all snapshots.

    The status is ``done``, ``pending`` or ``rejected``. A job is rejected if the setting would have no effect or
    the format's connector is missing.
    """
    lake = ScratchLake(spark, data_dir, "accounts")
    days = _get_snapshot_dates(spark, data_dir)
    reports = []
    for file_format, limit in product(("parquet", "delta"), ("hours", "versions")):
        try:
            for day in days:
                settings = {
                    "file_format": file_format,
                    "limit": limit,
                    limit: 3,
                    "extract": _snapshot_date_predicate(day),
                }
                job = lake.job(JOBS_DIR / "accounts_retained.yaml", **settings)
                pending = run_batch(spark, job, at=_start_of_day(day)).pending_cleanup
        except InvalidJobError as exc:
            reports.append((file_format, limit, "rejected", None, None, str(exc)))
            continue
        table_stats = (
            open_destination(spark, job.target).count(),
            Location(spark, job.target.path).total_bytes(),
        )
        reports.append(
            (
                file_format,
                limit,
                "pending" if pending else "done",
                *table_stats,
                "; ".join(pending) or None,
            )
        )
    schema = "target_format string, setting string, cleanup string, table_rows long, stored_bytes long, detail string"
    return small_frame(spark, reports, schema)


def run_configured_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a directory of job files twice and return the outcomes. One of the files is invalid."""
    lake = ScratchLake(spark, data_dir, "jobs")
    reports = []
    for pass_no in (1, 2):
        outcomes = run_job_files(
            spark, [JOBS_DIR / "example_folder"], lake.variables, drain=True
        )
        reports.append(
            outcomes_to_dataframe(spark, outcomes).withColumn("pass_no", lit(pass_no))
        )
    return reduce(DataFrame.union, reports).select(
        "job_name", "pass_no", "outcome", "rows_written", "table_rows"
    )


def _register_snapshots(spark: SparkSession, data_dir: str) -> CatalogEntry:
    lake = ScratchLake(spark, data_dir, "accounts")
    snapshots = read_table(spark, data_dir, "account_snapshots")
    table = lake.table("accounts", partition_by=["snapshot_date"])
    entry = CatalogEntry(spark, lake.table_name)
    is_oldest = col("snapshot_date") == _get_snapshot_dates(spark, data_dir)[0]
    table.write(snapshots.filter(is_oldest))
    entry.register(table, {"owner": "ingest", "stage": "raw"})
    table.write(snapshots.filter(~is_oldest))
    entry.register(table)
    return entry


def _get_snapshot_dates(spark: SparkSession, data_dir: str) -> list[date]:
    """Return the snapshot dates, treating an empty source as one empty snapshot dated today."""
    return read_snapshots(spark, data_dir).versions or [date.today()]


def _snapshot_date_predicate(day: date) -> str:
    return f"snapshot_date = DATE '{day}'"


def _start_of_day(day: date) -> datetime:
    return datetime(day.year, day.month, day.day)
