"""Entry point for validating and running multiple job files."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from landfall.errors import InvalidJobError
from landfall.frames import small_frame
from landfall.plans.batch import run_batch
from landfall.plans.destinations import open_destination
from landfall.plans.job_files import find_job_files, load_job
from landfall.plans.spec import Job, StreamJob
from landfall.plans.stream import StreamRun
from landfall.tables.ledger import RunEntry

log = logging.getLogger(__name__)


class JobOutcome(NamedTuple):
    """The result of one job.

    ``outcome`` is ``succeeded``, ``rejected`` for invalid settings, or ``failed`` for a runtime error.
    ``pending_cleanup`` lists expired data that this run does not delete, as folders or as the statement to remove it.
    """

    job_name: str
    outcome: str
    rows_written: int = 0
    table_rows: int = 0
    message: str = ""
    pending_cleanup: Sequence[str] = ()
    pending_bytes: int = 0


class JobValidationResult(NamedTuple):
    """The valid, non-conflicting jobs and the outcomes of the rejected ones."""

    valid: list[Job]
    rejected: list[JobOutcome]


def validate_job_files(
    paths: Iterable[str | Path], variables: Mapping[str, Any] | None = None
) -> JobValidationResult:
    """Validate each job file, rejecting any that shares an output path with an earlier job. Does not require Spark."""
    result = JobValidationResult([], [])
    job_name_by_path = {}
    for file in find_job_files(paths):
        try:
            job = load_job(file, **(variables or {}))
            for key, path in job.written_paths().items():
                if path in job_name_by_path:
                    raise InvalidJobError(
                        f"{key}: is also written by job {job_name_by_path[path]}"
                    )
        except InvalidJobError as error:
            result.rejected.append(
                _log_outcome(JobOutcome(file.stem, "rejected", message=str(error)))
            )
        else:
            job_name_by_path |= dict.fromkeys(job.written_paths().values(), job.name)
            result.valid.append(job)
    return result


def run_job_files(
    spark: SparkSession,
    paths: Iterable[str | Path],
    variables: Mapping[str, Any] | None = None,
    *,
    drain: bool = False,
) -> list[JobOutcome]:
    """Run every job file. A rejected or failed job does not block the others.

    Batch jobs run sequentially. Streams are started in order and run concurrently until they terminate or, with
    ``drain``, until they have processed all available data.
    """
    jobs, outcomes = validate_job_files(paths, variables)
    streams = []
    for job in jobs:
        try:
            if isinstance(job, StreamJob):
                run = StreamRun(spark, job.drained() if drain else job)
                streams.append((run, run.start()))
            else:
                outcomes.append(
                    _build_success_outcome(spark, job, run_batch(spark, job))
                )
        except Exception as error:
            outcomes.append(_build_failure_outcome(job, error))
    for run, query in streams:
        try:
            outcomes.append(_build_success_outcome(spark, run.job, run.finish(query)))
        except Exception as error:
            outcomes.append(_build_failure_outcome(run.job, error))
    return outcomes


def outcomes_to_dataframe(
    spark: SparkSession, outcomes: Iterable[JobOutcome]
) -> DataFrame:
    """Convert job outcomes to a DataFrame for storage or reporting."""
    schema = (
        "job_name string, outcome string, rows_written bigint, table_rows bigint, message string, "
        "pending_cleanup array<string>, pending_bytes bigint"
    )
    return small_frame(spark, outcomes, schema)


def _build_success_outcome(
    spark: SparkSession, job: Job, entry: RunEntry
) -> JobOutcome:
    log.info("%s: run %d wrote %d rows", job.name, entry.run_no, entry.rows_written)
    table_rows = open_destination(spark, job.target).count()
    message = (
        "expired data is still in storage; see pending_cleanup"
        if entry.pending_cleanup
        else ""
    )
    pending = entry.pending_cleanup, entry.pending_bytes
    return JobOutcome(
        job.name, "succeeded", entry.rows_written, table_rows, message, *pending
    )


def _build_failure_outcome(job: Job, error: Exception) -> JobOutcome:
    message, _, _java_stack_trace = job.redact(str(error)).partition("\n\tat ")
    status = "rejected" if isinstance(error, InvalidJobError) else "failed"
    return _log_outcome(JobOutcome(job.name, status, message=message.strip()))


def _log_outcome(outcome: JobOutcome) -> JobOutcome:
    log.warning("%s %s: %s", outcome.job_name, outcome.outcome, outcome.message)
    return outcome
