"""Streaming ingestion of topics into bronze tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from landfall.functions.times import INGESTED_AT
from landfall.plans.runner import outcomes_to_dataframe, run_job_files
from landfall.plans.spec import StreamJob
from landfall.plans.stream import StreamRun, replay_dead_letters, run_stream
from landfall.queries.lake import ScratchLake
from landfall.queries.streams import JOBS_DIR
from landfall.tables.bronze import BronzeTable
from landfall.tables.ledger import RunLedger


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a JSON, an Avro and a text stream concurrently in one application and return their outcomes."""
    lake = ScratchLake(spark, data_dir, "topics")
    job_files = [
        JOBS_DIR / f"{name}.yaml"
        for name in ("scans", "sensor_readings", "gateway_logs")
    ]
    outcomes = outcomes_to_dataframe(
        spark, run_job_files(spark, job_files, lake.variables, drain=True)
    )
    return outcomes.select("job_name", "outcome", "rows_written", "table_rows")


def stream_ingest_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest JSON scans into a registered table: one timestamped row each, decoded with the subject's schema."""
    return _ingest_and_read(spark, data_dir, "scans")


def stream_ingest_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest Avro weighings into a registered table: one timestamped row each, decoded with the subject's schema."""
    return _ingest_and_read(spark, data_dir, "weighings")


def stream_avro_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest sensor readings from several schema versions into the latest, recording each invalid frame's error."""
    return _ingest_and_read(spark, data_dir, "sensor_readings")


def stream_raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the text topics into one table without decoding, so that they can be reparsed later."""
    return _ingest_and_read(spark, data_dir, "raw_text")


def stream_start_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay scans from the middle of the period and return them with each partition's starting offset."""
    return _ingest_and_read(spark, data_dir, "scans_replay")


def stream_append_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each micro-batch of gateway log lines to an unpartitioned table."""
    return _ingest_and_read(spark, data_dir, "gateway_logs")


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scan message's destination: bronze with its id, or the dead-letter table with a reason."""
    lake = ScratchLake(spark, data_dir, "checked_scans")
    job = lake.job(JOBS_DIR / "checked_scans.yaml")
    run_stream(spark, job.drained())
    return _read_routed_messages(lake, job)


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay dead letters without the type check on weight and return each scan message's final destination."""
    lake = ScratchLake(spark, data_dir, "checked_scans")
    run_stream(spark, lake.job(JOBS_DIR / "checked_scans.yaml").drained())
    relaxed_job = lake.job(
        JOBS_DIR / "checked_scans.yaml", checked=["scan_id", "scanned_at"]
    )
    replay_dead_letters(spark, relaxed_job)
    return _read_routed_messages(lake, relaxed_job)


def stream_checkpoint_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a stream twice and return each run's row count. The second resumes from the checkpoint and writes none."""
    job = (
        ScratchLake(spark, data_dir, "raw_text")
        .job(JOBS_DIR / "raw_text.yaml")
        .drained()
    )
    for _ in range(2):
        run_stream(spark, job)
    return RunLedger(spark, job.ledger_path).read().select("run_no", "rows_written")


def stream_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest scans on a 30-second trigger, stopping the stream once it has caught up."""
    run = StreamRun(
        spark,
        ScratchLake(spark, data_dir, "logged_scans").job(
            JOBS_DIR / "logged_scans.yaml"
        ),
    )
    run.catch_up()
    return run.destination.read().drop(INGESTED_AT)


def _ingest_and_read(spark: SparkSession, data_dir: str, job_name: str) -> DataFrame:
    lake = ScratchLake(spark, data_dir, job_name)
    job = lake.job(JOBS_DIR / f"{job_name}.yaml")
    run_stream(spark, job.drained())
    return lake.read(job)


def _read_routed_messages(lake: ScratchLake, job: StreamJob) -> DataFrame:
    position_columns = ["msg_partition", "msg_offset"]
    dead_letters = BronzeTable(lake.spark, job.dead_letters.path).read()
    rejected_df = dead_letters.select(
        *position_columns, lit("dead_letter").alias("destination"), "reason"
    )
    valid_df = lake.read(job).select(
        *position_columns, lit("bronze").alias("destination"), "scan_id"
    )
    return rejected_df.unionByName(valid_df, allowMissingColumns=True)
