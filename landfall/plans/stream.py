"""Streaming jobs: read and decode messages, add audit columns, append to bronze and register the table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from landfall.errors import InvalidJobError
from landfall.functions.json_payloads import PAYLOAD_COLUMN
from landfall.functions.times import INGESTED_AT, with_ingested_at, utc_now
from landfall.plans.destinations import WriteBatch, open_destination
from landfall.plans.spec import StreamJob
from landfall.sources.messages import OFFSET_KEY_COLUMNS
from landfall.streaming.progress import ProgressLog
from landfall.tables.bronze import BronzeTable
from landfall.tables.ledger import RunEntry, RunLedger
from landfall.tables.loads import LOAD_COLUMN, WriteTransaction
from landfall.workspace import staged

_ROW_COLUMN = "_row"
_DEAD_LETTER_COLUMNS = [
    *OFFSET_KEY_COLUMNS,
    "msg_ts",
    "ts_type",
    "msg_key",
    "msg_value",
    "reason",
]


def run_stream(spark: SparkSession, job: StreamJob) -> RunEntry:
    """Run a streaming job until it is stopped (or drained, if so configured) and record the run in the ledger."""
    run = StreamRun(spark, job)
    return run.finish(run.start())


def replay_dead_letters(spark: SparkSession, job: StreamJob) -> int:
    """Revalidate a stopped stream's dead letters against its current schema and rules, and write those that pass.

    Returns the number of recovered rows. The bronze commit records which version of the dead-letter table was
    replayed, so an interrupted replay is safe to retry.
    """
    if not job.dead_letters:
        raise InvalidJobError(f"dead_letters: job {job.name} keeps none")
    dlq_table = BronzeTable(spark, job.dead_letters.path)
    destination = open_destination(spark, job.target)
    last_txn = dlq_table.last_step(dlq_table.location.path)
    txn = WriteTransaction(
        dlq_table.location.path, last_txn.number + 1 if last_txn else 1
    )
    result = destination.landed(txn)
    version = result.notes["letters_version"] if result else dlq_table.current().version

    records = dlq_table.read(version).withColumn("start_offset", lit(None).cast("long"))
    with staged(_decode_records(records, job, run_no=None)) as (validated, _):
        is_valid = col("reason").isNull()
        recovered = validated.filter(is_valid).select(f"{_ROW_COLUMN}.*")
        result = result or destination.land(
            WriteBatch(recovered, txn, measures={"letters_version": lit(version)})
        )
        remaining = dlq_table.stage(
            validated.filter(~is_valid).select(_DEAD_LETTER_COLUMNS)
        )
        dlq_table.publish(
            remaining, "replace", hides=f"{LOAD_COLUMN} <= {version}", step=txn
        )
    destination.maintain(job.retention)
    return result.rows


class StreamRun:
    """A single run of a streaming job. Loads the payload schema and validates it against the table before ingesting."""

    def __init__(self, spark: SparkSession, job: StreamJob):
        self.spark = spark
        self.job = job
        self.destination = open_destination(spark, job.target)
        self.ledger = RunLedger(spark, job.ledger_path)
        self.entry = self.ledger.begin(job.name, job.target.mode)
        self.dead_letters = (
            BronzeTable(spark, job.dead_letters.path) if job.dead_letters else None
        )
        self.progress = (
            ProgressLog(spark, job.progress_log, job.source)
            if job.progress_log
            else None
        )
        self.rows_written = 0

    def start(self) -> StreamingQuery:
        """Create and register the tables so they can be queried immediately, then start the stream."""
        job = self.job
        with self.ledger.recording_failure(self.entry):
            records = _decode_records(
                job.source.read(self.spark, job.stream.checkpoint),
                job,
                self.entry.run_no,
            )
            self.destination.declare(records.schema[_ROW_COLUMN].dataType)
            self.destination.maintain(job.retention)
            if self.dead_letters:
                self.dead_letters.declare(records.select(_DEAD_LETTER_COLUMNS).schema)
            return job.stream.start(records, self.write_batch)

    def finish(self, query: StreamingQuery) -> RunEntry:
        """Wait for the query to terminate and record the outcome in the ledger."""
        with self.ledger.recording_failure(self.entry):
            query.awaitTermination()
            cleanup = self.destination.maintain(self.job.retention)
        return self.ledger.record_success(self.entry, self.rows_written, cleanup)

    def catch_up(self) -> RunEntry:
        """Run the job on its configured trigger until it has no backlog. Requires a progress log."""
        query = self.start()
        self.progress.stop_when_caught_up(query)
        return self.finish(query)

    def write_batch(self, batch: DataFrame, txn: WriteTransaction) -> None:
        """Write one micro-batch. Each table commits a transaction only once, so retries are idempotent."""
        if not (self.dead_letters or self.progress):
            self._land(batch, txn)
            return
        started_at = utc_now()
        batch.persist()
        try:
            if self.dead_letters:
                is_valid = col("reason").isNull()
                self.dead_letters.write(
                    batch.filter(~is_valid).select(_DEAD_LETTER_COLUMNS), step=txn
                )
                self._land(batch.filter(is_valid), txn)
            else:
                self._land(batch, txn)
            if self.progress:
                self.progress.record(batch, txn, started_at)
        finally:
            batch.unpersist()

    def _land(self, records: DataFrame, txn: WriteTransaction) -> None:
        self.rows_written += self.destination.land(
            WriteBatch(records.select(f"{_ROW_COLUMN}.*"), txn)
        ).rows
        self.destination.after_batch(txn, self.job.retention)


def _decode_records(
    records: DataFrame, job: StreamJob, run_no: int | None
) -> DataFrame:
    """Decode each record into a bronze row struct, plus any columns needed for dead letters or the progress log."""
    decoded = job.payload.decode(records)
    row = struct(*job.payload.keep, f"{PAYLOAD_COLUMN}.*")
    if job.target.run_column:
        row = row.withField(job.target.run_column, lit(run_no).cast("int"))
    if job.target.stamp == "spark":
        decoded = with_ingested_at(decoded)
        row = row.withField(INGESTED_AT, col(INGESTED_AT))
    if job.dead_letters:
        validated = decoded.withColumn("reason", job.dead_letters.reason(job.payload))
        # The batch is cached while both tables are written, so keep the raw bytes only for dead letters.
        raw_columns = {
            name: when(col("reason").isNotNull(), col(name))
            for name in ("msg_key", "msg_value")
        }
        return validated.select(
            row.alias(_ROW_COLUMN), *_DEAD_LETTER_COLUMNS
        ).withColumns(raw_columns)
    return decoded.select(
        row.alias(_ROW_COLUMN), *(OFFSET_KEY_COLUMNS if job.progress_log else [])
    )
