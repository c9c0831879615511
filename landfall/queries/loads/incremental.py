"""Incremental loads of the shipment revisions, replayed week by week."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from landfall.functions.columns import is_true
from landfall.monitoring.cursors import CursorAudit
from landfall.operators.cursor import Watermark, get_max_cursor
from landfall.operators.joins import skew_join
from landfall.plans.batch import open_state_table, run_batch
from landfall.plans.destinations import open_destination
from landfall.plans.spec import BatchJob
from landfall.queries.inputs import (
    CURSOR_START,
    WEEK_1,
    WEEK_2,
    WEEK_3,
    WEEK_4,
    committed_before,
    read_table,
)
from landfall.queries.lake import ScratchLake
from landfall.queries.loads import JOBS_DIR
from landfall.tables.ledger import RunLedger
from landfall.tables.merge import replace_partitions
from landfall.tables.quarantine import (
    FAULTS_COLUMN,
    flag_unmatched_keys,
    append_or_quarantine,
    apply_validation_rules,
)

# Commit-time cutoff for each run. None makes the entire source visible.
WEEKLY_RUNS = (WEEK_2, WEEK_3, WEEK_4, None)


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after four weekly loads and a no-op fifth, each appending only rows above its high watermark."""
    return _replay_and_read(spark, data_dir, "shipments.yaml", [*WEEKLY_RUNS, None])


def incremental_query_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after two incremental loads from a SQL file that joins non-deleted revisions to accounts."""
    return _replay_and_read(
        spark, data_dir, "shipments_with_accounts.yaml", [WEEK_3, None]
    )


def incremental_id_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after weekly loads that use the increasing revision ID as the cursor instead of a timestamp."""
    return _replay_and_read(spark, data_dir, "shipments_by_id.yaml", WEEKLY_RUNS)


def incremental_lookback_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after weekly loads whose 48-hour lookback captures late and tied revisions without duplicates."""
    return _replay_and_read(
        spark, data_dir, "shipments_with_lookback.yaml", WEEKLY_RUNS
    )


def incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each parcel after weekly upserts and soft deletes."""
    return _replay_and_read(spark, data_dir, "current_parcels.yaml", WEEKLY_RUNS).drop(
        "is_deleted"
    )


def state_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after one full and three incremental loads, rewinding the state table's watermark after run 2."""
    lake = ScratchLake(spark, data_dir, "shipments")
    job = _replay_runs(lake, "shipments_with_state.yaml", WEEKLY_RUNS[:2])
    open_state_table(spark, job).save("2025-03-10T00:00:00")
    _replay_runs(lake, "shipments_with_state.yaml", WEEKLY_RUNS[2:])
    watermark_used = col("mark_before").cast("timestamp_ntz").alias("mark_used")
    loaded = skew_join(
        lake.read(job),
        RunLedger(spark, job.ledger_path).read().select("run_no", watermark_used),
        ["run_no"],
    )
    return loaded.select(
        "revision_id",
        "run_no",
        "tracking_no",
        "ship_date",
        "charge",
        "last_updated",
        "mark_used",
    )


def bronze_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bronze revision counts and charges by ship date and status after two incremental loads."""
    grouped = _replay_and_read(
        spark, data_dir, "shipments.yaml", [WEEK_3, None]
    ).groupBy("ship_date", "status")
    return grouped.agg(
        count("*").alias("revisions"), F.sum("charge").alias("total_charge")
    )


def run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger row counts and watermarks for six loads, starting on an empty source and ending with a no-op."""
    job = _replay_runs(
        ScratchLake(spark, data_dir, "shipments"),
        "shipments.yaml",
        [WEEK_1, *WEEKLY_RUNS, None],
    )
    before, after = (
        col(name).cast("timestamp_ntz") for name in ("mark_before", "mark_after")
    )
    return (
        RunLedger(spark, job.ledger_path)
        .read()
        .select("run_no", before, "rows_written", after, "finished_at")
    )


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next run's starting watermark after a load with all revisions visible."""
    job = _replay_runs(
        ScratchLake(spark, data_dir, "shipments"), "shipments.yaml", [None]
    )
    watermark = (
        open_destination(spark, job.target).mark(job.name, job.cursor.column)
        or job.cursor.start
    )
    return spark.range(1).select(lit(watermark).cast("timestamp_ntz").alias("mark"))


def cursor_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revisions a load would fetch if the previous load had run mid-period."""
    revisions = read_table(spark, data_dir, "shipment_revisions")
    watermark = get_max_cursor(
        revisions.filter(committed_before(WEEK_3)), "last_updated"
    )
    return Watermark("last_updated", watermark or str(CURSOR_START)).rows_above(
        revisions
    )


def incremental_missed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which revisions weekly loads miss without a lookback, and why, to help decide whether one is needed."""
    missed = _build_weekly_audit(spark, data_dir).missed_rows()
    return missed.select(
        "revision_id", "tracking_no", "last_updated", "first_run", "mark", "reason"
    )


def lookback_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the revisions weekly loads would write, miss and fetch with lookback windows from zero to one week."""
    return _build_weekly_audit(spark, data_dir).compare_lookbacks(
        [0, 1, 6, 24, 48, 96, 168]
    )


def partition_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mid-period bronze after backfilling one week of ship date partitions with non-deleted revisions."""
    revisions = read_table(spark, data_dir, "shipment_revisions")
    columns = ["revision_id", "tracking_no", "ship_date", "charge", "is_deleted"]
    bronze = ScratchLake(spark, data_dir, "shipments").table(
        "shipments", partition_by=["ship_date"]
    )
    bronze.write(
        revisions.filter(committed_before(WEEK_3)).select(
            *columns, lit(1).alias("load_no")
        )
    )

    in_backfill_range = col("ship_date").between(date(2025, 3, 10), date(2025, 3, 16))
    reloaded = revisions.filter(in_backfill_range & ~is_true("is_deleted"))
    replace_partitions(
        bronze, reloaded.select(*columns, lit(2).alias("load_no")), in_backfill_range
    )
    return bronze.read()


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load revisions, returning each row's destination (bronze or quarantine) and validation errors."""
    revisions = read_table(spark, data_dir, "shipment_revisions")
    accounts = read_table(spark, data_dir, "account_snapshots")
    rules = {
        "no_cursor": col("last_updated").isNull(),
        "no_partition": col("ship_date").isNull(),
        "negative_charge": col("charge") < 0,
        "unknown_account": col("is_unknown"),
    }
    flagged = flag_unmatched_keys(revisions, accounts, ["account_id"], "is_unknown")
    validated = apply_validation_rules(flagged, rules).drop("is_unknown")
    lake = ScratchLake(spark, data_dir, "shipments")
    bronze = lake.table("shipments", partition_by=["ship_date"])
    quarantine = lake.table("quarantine")
    append_or_quarantine(validated, bronze, quarantine)

    quarantined = quarantine.read().select(
        "revision_id",
        "tracking_no",
        lit("quarantine").alias("destination"),
        FAULTS_COLUMN,
    )
    return quarantined.union(
        bronze.read().select("revision_id", "tracking_no", lit("bronze"), lit(None))
    )


def _build_weekly_audit(spark: SparkSession, data_dir: str) -> CursorAudit:
    revisions = read_table(spark, data_dir, "shipment_revisions")
    return CursorAudit(
        revisions,
        "last_updated",
        "committed_at",
        [WEEK_2, WEEK_3, WEEK_4],
        CURSOR_START,
    )


def _replay_runs(
    lake: ScratchLake, job_file: str, cutoffs: Sequence[datetime | None]
) -> BatchJob:
    """Run a job once per cutoff, limiting the source to rows committed before that cutoff."""
    for cutoff in cutoffs:
        job = lake.job(JOBS_DIR / job_file, visible=committed_before(cutoff))
        run_batch(lake.spark, job)
    return job


def _replay_and_read(
    spark: SparkSession,
    data_dir: str,
    job_file: str,
    cutoffs: Sequence[datetime | None],
) -> DataFrame:
    lake = ScratchLake(spark, data_dir, "shipments")
    return lake.read(_replay_runs(lake, job_file, cutoffs))
