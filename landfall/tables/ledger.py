"""Audit ledger of job runs. Settings and error messages are never stored, so credentials cannot leak into it."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from landfall.frames import create_empty_df
from landfall.functions.times import utc_now
from landfall.storage import AppendOnlyLog, Location, escape_glob
from landfall.tables.retention import CleanupResult

_LEDGER_SCHEMA = (
    "job_name string, run_no int, write_mode string, outcome string, started_at timestamp, finished_at timestamp, "
    "rows_written bigint, mark_before string, mark_after string, pending_cleanup array<string>, pending_bytes bigint"
)


def _utc_now_iso() -> str:
    return utc_now().isoformat(timespec="microseconds") + "Z"


@dataclass(frozen=True)
class RunEntry:
    """A single run attempt. Retries reuse the same ``run_no`` until one succeeds."""

    job_name: str
    run_no: int
    write_mode: str
    outcome: str = "running"
    started_at: str = field(default_factory=_utc_now_iso)
    finished_at: str | None = None
    rows_written: int | None = None
    mark_before: str | None = None
    mark_after: str | None = None
    pending_cleanup: Sequence[str] = ()
    pending_bytes: int = 0


class RunLedger:
    """An append-only ledger with one JSON file per successful run, numbered from 1, and one per failed attempt."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        ledger_dir = Location(spark, path)
        self._successes = AppendOnlyLog(ledger_dir / "succeeded")
        self._failures = AppendOnlyLog(ledger_dir / "failed")

    def begin(self, job_name: str, write_mode: str) -> RunEntry:
        """Create the entry for the next run. Nothing is persisted until the run ends."""
        return RunEntry(job_name, len(self._successes) + 1, write_mode)

    def record_success(
        self,
        run: RunEntry,
        rows_written: int,
        cleanup: CleanupResult,
        watermark_before: str | None = None,
        watermark_after: str | None = None,
    ) -> RunEntry:
        """Record a run as succeeded, which advances the run number."""
        finished_at = _utc_now_iso()
        if run.run_no > 1:
            # Guard against clock skew, since consecutive runs may execute on different machines.
            finished_at = max(
                finished_at, self._successes.get(run.run_no - 2)["finished_at"]
            )
        entry = replace(
            run,
            outcome="succeeded",
            finished_at=finished_at,
            rows_written=rows_written,
            mark_before=watermark_before,
            mark_after=watermark_after,
            pending_cleanup=cleanup.pending,
            pending_bytes=cleanup.pending_bytes,
        )
        self._successes.add(run.run_no - 1, asdict(entry))
        return entry

    @contextmanager
    def recording_failure(self, run: RunEntry) -> Iterator[None]:
        """Record the attempt as failed if the block raises an exception, then re-raise it."""
        try:
            yield
        except Exception:
            entry = replace(run, outcome="failed", finished_at=_utc_now_iso())
            self._failures.add(len(self._failures), asdict(entry))
            raise

    def folders(self) -> list[str]:
        """Return the paths of the directories that contain entries."""
        return [
            run_log.folder.path
            for run_log in (self._successes, self._failures)
            if len(run_log)
        ]

    def read(self) -> DataFrame:
        """Read all entries, with watermarks as strings."""
        return read_ledgers(self.spark, self)


def read_ledgers(spark: SparkSession, *ledgers: RunLedger) -> DataFrame:
    """Read the entries of the given ledgers in a single scan, with watermarks as strings."""
    paths = [escape_glob(path) for ledger in ledgers for path in ledger.folders()]
    return (
        spark.read.schema(_LEDGER_SCHEMA).json(paths)
        if paths
        else create_empty_df(spark, _LEDGER_SCHEMA)
    )
