"""Land data in bronze tables and manage access to them."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import SparkSession

from landfall.access.directory import Directory
from landfall.access.offboarding import offboard
from landfall.access.publishing import AclStore, publish_acls
from landfall.access.sync import DirectoryStore, apply_access_files
from landfall.errors import InvalidJobError, LandfallError
from landfall.plans.batch import open_state_table
from landfall.plans.destinations import BronzeDestination
from landfall.plans.job_files import find_job_files, load_job
from landfall.plans.runner import validate_job_files, run_job_files
from landfall.plans.spec import BatchJob, Job, StreamJob
from landfall.plans.stream import replay_dead_letters
from landfall.queries import find_queries
from landfall.session import build_session
from landfall.sources.access_lists import read_desired_users
from landfall.sources.files import FileTable
from landfall.tables.compaction import compact
from landfall.tables.retention import find_deletable_folders


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Results are printed as JSON lines, and the exit status is 0 only if everything succeeded."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("landfall").setLevel(logging.INFO)
    try:
        return options.command(options)
    except LandfallError as error:
        print(f"landfall: {error}", file=sys.stderr)
        return 1


def _run(options: argparse.Namespace) -> int:
    """Run the jobs in the given files or folders."""
    outcomes = run_job_files(
        _session(options), options.jobs, dict(options.var), drain=options.drain
    )
    for outcome in outcomes:
        _print_json(**outcome._asdict())
    return int(any(outcome.outcome != "succeeded" for outcome in outcomes))


def _check(options: argparse.Namespace) -> int:
    """Validate job files without running them or starting Spark."""
    valid, rejected = validate_job_files(options.jobs, dict(options.var))
    for job in valid:
        _print_json(job_name=job.name, valid=True)
    for outcome in rejected:
        _print_json(job_name=outcome.job_name, valid=False, message=outcome.message)
    return int(bool(rejected))


def _replay(options: argparse.Namespace) -> int:
    """Replay dead-letter records that pass the current schema and rules. The streams must be stopped."""
    for job in _load_jobs(options):
        if isinstance(job, StreamJob) and job.dead_letters:
            _print_json(
                job_name=job.name,
                rows_recovered=replay_dead_letters(_session(options), job),
            )
    return 0


def _compact(options: argparse.Namespace) -> int:
    """Compact small files in the jobs' tables. The jobs must not be running."""
    for job, destination in _iter_bronze_targets(options):
        rows_rewritten = compact(destination.table)
        destination.maintain(job.retention)
        _print_json(job_name=job.name, rows_rewritten=rows_rewritten)
    return 0


def _list_deletable(options: argparse.Namespace) -> int:
    """List the folders in the jobs' tables that have expired or were orphaned by a crash. Nothing is deleted."""
    for job, destination in _iter_bronze_targets(options):
        for folder in find_deletable_folders(destination.table, job.retention):
            _print_json(job_name=job.name, folder=folder)
    return 0


def _set_watermark(options: argparse.Namespace) -> int:
    """Set the watermark in each job's state table, so that its next run loads from that point."""
    for job in _load_jobs(options):
        if not (isinstance(job, BatchJob) and job.state_path):
            raise InvalidJobError(f"{job.name} keeps no state table")
        open_state_table(_session(options), job).save(options.to)
        _print_json(job_name=job.name, mark=options.to)
    return 0


def _sync_directory(options: argparse.Namespace) -> int:
    """Add the desired users, groups and memberships that are missing from the directory."""
    spark = _session(options)
    desired_df = read_desired_users(spark, options.access_list)
    export = _load_directory_export(options)
    store = DirectoryStore(spark, options.store)
    if options.dry_run:
        store.plan(desired_df, export)
    else:
        store.sync(desired_df, export)
    _print_json(requests=store.outbox.current().rows)
    return 0


def _apply_access(options: argparse.Namespace) -> int:
    """Sync the directory with YAML access files, and store the permissions that their groups grant."""
    store = apply_access_files(
        _session(options),
        options.access_list,
        _load_directory_export(options),
        options.store,
    )
    _print_json(requests=store.outbox.count(), permissions=store.permissions.count())
    return 0


def _offboard(options: argparse.Namespace) -> int:
    """Remove inactive and unlisted users from the synced groups and the published ACL documents."""
    spark = _session(options)
    stores = DirectoryStore(spark, options.store), AclStore(spark, options.acls)
    changes = offboard(
        read_desired_users(spark, options.access_list),
        _load_directory_export(options),
        *stores,
    )
    for summary in changes.groupBy("target_kind", "action").count().collect():
        _print_json(**summary.asDict())
    return 0


def _publish_acls(options: argparse.Namespace) -> int:
    """Publish one ACL document per object in a grant list."""
    store = publish_acls(_session(options), options.grant_list, options.store)
    if options.export:
        store.export(options.export)
    _print_json(documents=store.documents().count())
    return 0


def _list_queries(options: argparse.Namespace) -> int:
    """List the built-in queries and what each returns."""
    for name, query in find_queries().items():
        _print_json(name=name, returns=inspect.getdoc(query).partition("\n")[0])
    return 0


def _run_query(options: argparse.Namespace) -> int:
    """Run a built-in query, such as offset_gap_audit."""
    if (query := find_queries().get(options.name)) is None:
        raise LandfallError(
            f"there is no query {options.name}; 'landfall queries' lists them"
        )
    result = query(_session(options), options.data)
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show()
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="landfall", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], int]
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "--drain",
        action="store_true",
        help="stop streams once they have read what there is",
    )
    watermark_parser = add_command("set-mark", _set_watermark)
    watermark_parser.add_argument(
        "--to", required=True, help="the new mark, such as 2025-03-10T00:00:00"
    )
    job_handlers = {
        "check": _check,
        "replay": _replay,
        "compact": _compact,
        "deletable": _list_deletable,
    }
    for job_parser in [
        run_parser,
        watermark_parser,
        *(add_command(name, handler) for name, handler in job_handlers.items()),
    ]:
        job_parser.add_argument("jobs", nargs="+", help="YAML job files or folders")
        job_parser.add_argument(
            "--var",
            action="append",
            default=[],
            type=_parse_variable,
            metavar="NAME=VALUE",
            help="fills ${NAME} in them",
        )

    sync_parser = add_command("sync-directory", _sync_directory)
    sync_parser.add_argument(
        "--dry-run", action="store_true", help="write only the outbox"
    )
    offboard_parser = add_command("offboard", _offboard)
    offboard_parser.add_argument(
        "--acls", required=True, help="the folder of the published documents"
    )
    for access_parser in (
        sync_parser,
        offboard_parser,
        add_command("apply-access", _apply_access),
    ):
        access_parser.add_argument(
            "access_list",
            help="a YAML file; or a folder of them to apply, else a Parquet table",
        )
        access_parser.add_argument(
            "--users", required=True, help="the directory's exported users, as Parquet"
        )
        access_parser.add_argument(
            "--groups",
            required=True,
            help="the directory's exported groups, as Parquet",
        )
        access_parser.add_argument(
            "--store",
            required=True,
            help="the folder for the synced tables and the outbox",
        )

    publish_parser = add_command("publish-acls", _publish_acls)
    publish_parser.add_argument(
        "grant_list", help="a YAML file or Parquet table of grants"
    )
    publish_parser.add_argument(
        "--store", required=True, help="the folder for the table of documents"
    )
    publish_parser.add_argument(
        "--export",
        help="a new folder that also gets each document as a file of its own",
    )

    add_command("queries", _list_queries)
    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name")
    query_parser.add_argument(
        "--data", required=True, help="the folder that holds the platform's tables"
    )
    query_parser.add_argument(
        "--out",
        help="a new folder for the result as Parquet; without it, the first rows are shown",
    )
    return parser


def _parse_variable(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _load_jobs(options: argparse.Namespace) -> list[Job]:
    return [
        load_job(file, **dict(options.var)) for file in find_job_files(options.jobs)
    ]


def _iter_bronze_targets(
    options: argparse.Namespace,
) -> Iterator[tuple[Job, BronzeDestination]]:
    for job in _load_jobs(options):
        if job.target.format == "delta":
            raise InvalidJobError(
                f"{job.name} writes a Delta table, which is maintained with OPTIMIZE and VACUUM"
            )
        yield job, BronzeDestination(_session(options), job.target)


def _load_directory_export(options: argparse.Namespace) -> Directory:
    users, groups = (
        FileTable(path=path).read(_session(options))
        for path in (options.users, options.groups)
    )
    return Directory.from_export(users, groups)


def _session(options: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(options.master)


def _print_json(**fields) -> None:
    print(json.dumps(fields))
