"""Bronze tables stored as plain files.

Spark's file writers are not atomic, and overwrite mode deletes the existing data first. Each load is therefore staged
in a hidden directory with ``DataFrame.write``, then committed together with its commit marker by a single rename::

    <table>/generation-00000002/_load=00000003/_kind=append/ship_date=2025-03-01/part-*.parquet
    <table>/generation-00000002/_load=00000003/_marker/load.json

A *generation* is a regular partitioned directory in which each append adds a partition. An overwrite starts a new
generation, and the latest one is the current table. A crash leaves at most a staging directory that readers ignore.
"""

import json
from bisect import bisect_right
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, replace
from datetime import datetime
from functools import reduce
from itertools import groupby

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from landfall.errors import (
    SchemaMismatchError,
    StorageError,
    TableExistsError,
    UnreadableTableError,
)
from landfall.frames import create_empty_df
from landfall.functions.columns import alias_columns, quoted_cols
from landfall.functions.times import utc_now
from landfall.storage import Location, escape_glob
from landfall.tables.formats import FILE_FORMATS
from landfall.tables.loads import (
    DELETED_COLUMN,
    KIND_COLUMN,
    LOAD_COLUMN,
    REWRITE_KINDS,
    CommittedTransaction,
    Kind,
    Load,
    WriteTransaction,
)
from landfall.tables.schemas import merge_schemas

WRITE_MODES = ("append", "overwrite", "ignore", "errorifexists")
STAGING_PREFIX = "_staging-"
_GENERATION_PREFIX = "generation-"
_STAGED_DATA_DIR = "rows"
_COMMIT_MARKER_PATH = "_marker/load.json"


class BronzeTable:
    """A bronze table at a path. The first load sets the file format and partitioning, so later callers can omit them.

    ``evolve_schema`` allows a load to add columns. ``rebalance`` shuffles the rows before a partitioned write, so that
    a small partition produces one file and a skewed partition is split across tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        file_format: str | None = None,
        partition_by: Sequence[str] | None = None,
        evolve_schema: bool = False,
        rebalance: bool = True,
    ):
        if file_format not in (None, *FILE_FORMATS):
            raise ValueError(
                f"unknown file format {file_format!r}; choose from {', '.join(FILE_FORMATS)}"
            )
        self.spark = spark
        self.location = Location(spark, path)
        self.evolve_schema = evolve_schema
        self.rebalance = rebalance
        self._file_format = file_format
        self._partition_by = None if partition_by is None else list(partition_by)
        self._latest: Load | None = None

    def latest(self) -> Load | None:
        """Return the latest load, or ``None`` if the table does not exist. Raises if the path contains other data."""
        if self._latest and self._is_newest(self._latest):
            return self._latest
        if generations := self.generations():
            latest_dir_name = self.generation_folder(generations[-1]).last(
                f"{LOAD_COLUMN}=*"
            )
            self._latest = self.load(
                int(latest_dir_name.partition("=")[2])
                if latest_dir_name
                else generations[-1]
            )
            return self._latest
        if unexpected_entry := self.location.last("[^_.]*"):
            raise UnreadableTableError(
                f"{self.location.path} holds {unexpected_entry}, but no bronze table"
            )
        return None

    def exists(self) -> bool:
        return self.latest() is not None

    def current(self) -> Load:
        """Return the latest load. Raises if the table does not exist."""
        if (latest := self.latest()) is None:
            raise UnreadableTableError(f"there is no table at {self.location.path}")
        return latest

    def load(self, version: int) -> Load:
        """Read the commit marker for a version. Versions start at 0."""
        ((_, load_dir),) = self._load_folders([version])
        try:
            return Load(**json.loads((load_dir / _COMMIT_MARKER_PATH).read_text()))
        except (Py4JJavaError, TypeError, ValueError) as error:
            raise UnreadableTableError(
                f"version {version} of {self.location.path} cannot be read"
            ) from error

    def history(self, versions: Iterable[int] | None = None) -> DataFrame:
        """Return ``version``, ``kind``, ``rows`` and ``written_at`` for the given versions, or all retained ones."""
        all_load_globs = [
            f"{escape_glob(self.location.path)}/{_GENERATION_PREFIX}*/{LOAD_COLUMN}=*"
        ]
        paths = (
            all_load_globs
            if versions is None
            else [
                escape_glob(load_dir.path)
                for _, load_dir in self._load_folders(versions)
            ]
        )
        schema = "version bigint, kind string, rows bigint, written_at timestamp_ntz"
        return self.spark.read.schema(schema).json(
            [f"{path}/{_COMMIT_MARKER_PATH}" for path in paths], mode="FAILFAST"
        )

    def generations(self) -> list[int]:
        """Return the starting version of each retained generation, oldest first."""
        return [
            int(name.removeprefix(_GENERATION_PREFIX))
            for name in self.location.glob(f"{_GENERATION_PREFIX}*")
        ]

    def generation_folder(self, generation: int) -> Location:
        return self.location / f"{_GENERATION_PREFIX}{generation:08d}"

    def last_step(self, writer: str) -> CommittedTransaction | None:
        """Return the writer's last committed transaction, if any."""
        latest = self.latest()
        return (
            CommittedTransaction(*latest.steps[writer])
            if latest and writer in latest.steps
            else None
        )

    def has_applied(self, step: WriteTransaction | None) -> bool:
        """Return whether this transaction, or a later one from the same writer, has been committed."""
        last_txn = self.last_step(step.writer) if step else None
        return last_txn is not None and last_txn.number >= step.number

    def read(self, version: int | None = None) -> DataFrame:
        """Read the current table, or time travel to an earlier version that has not expired."""
        load = self.current() if version is None else self.load(version)
        stored_df = self.stored_rows(load)
        if not load.changes:
            return stored_df.drop(LOAD_COLUMN)
        query = load.select_sql("\0").replace("{", "{{").replace("}", "}}")
        return self.spark.sql(
            query.replace("FROM \0", "FROM {stored}"), stored=stored_df
        )

    def count(self) -> int:
        """Return the row count, using the commit marker's value when available."""
        recorded_count = self.current().table_rows
        return self.read().count() if recorded_count is None else recorded_count

    def stored_rows(self, load: Load) -> DataFrame:
        """Return the live rows as of a load, with the version that wrote each. Pending changes are not applied."""
        df = self._scan(
            load, load.generation, [self.generation_folder(load.generation)]
        )
        return df.filter(f"{LOAD_COLUMN} <= {load.version} AND {load.is_live}")

    def written_by(self, versions: Iterable[int]) -> DataFrame:
        """Return the rows written by the given loads, with each row's version. Only their directories are listed."""
        current_load = self.current()
        by_generation = groupby(self._load_folders(versions), key=lambda pair: pair[0])
        scans = (
            self._scan(current_load, generation, [load_dir for _, load_dir in pairs])
            for generation, pairs in by_generation
        )
        return reduce(
            DataFrame.union,
            scans,
            create_empty_df(self.spark, current_load.stored_schema),
        ).drop(DELETED_COLUMN)

    def write(
        self,
        rows: DataFrame,
        mode: str = "append",
        *,
        step: WriteTransaction | None = None,
        at: datetime | None = None,
        measures: Mapping[str, Column] | None = None,
    ) -> Load | None:
        """Write rows in one of Spark's four save modes. Returns ``None`` if ``mode`` or ``step`` makes it a no-op."""
        if mode not in WRITE_MODES:
            raise ValueError(
                f"unknown write mode {mode!r}; choose from {', '.join(WRITE_MODES)}"
            )
        if self.has_applied(step) or (mode == "ignore" and self.exists()):
            return None
        if mode == "errorifexists" and self.exists():
            raise TableExistsError(f"there is already a table at {self.location.path}")
        if mode != "overwrite":
            self.fold()
        return self.publish(
            self.stage(rows, measures),
            mode if mode == "overwrite" else "append",
            step=step,
            at=at,
        )

    def fold(self) -> None:
        """Rewrite the table with its pending upsert changes applied, if there are any."""
        if (latest := self.latest()) and latest.changes:
            self.publish(self.stage(self.read()), "fold")

    def declare(self, schema: StructType) -> None:
        """Create an empty table, or validate and evolve the existing schema, before any data is written."""
        latest = self.latest()
        load = self._next_load(schema)
        if latest is None or latest.schema_json != load.schema_json:
            self.publish(load)

    def stage(
        self,
        rows: DataFrame,
        measures: Mapping[str, Column] | None = None,
        *,
        arrange: bool = True,
    ) -> Load:
        """Write rows to a staging directory, where they stay hidden until the load is published.

        ``measures`` are aggregate metrics observed during the write and stored in the load's ``notes``. Pass
        ``arrange=False`` to skip rebalancing when the DataFrame is already partitioned for the write.
        """
        load = self._next_load(
            StructType([field for field in rows.schema if field.name != DELETED_COLUMN])
        )
        rows = rows.to(
            StructType(
                [
                    *load.schema,
                    *(field for field in rows.schema if field.name == DELETED_COLUMN),
                ]
            )
        )
        if load.partition_by and arrange and self.rebalance:
            rows = rows.hint("rebalance", *quoted_cols(load.partition_by))
        observation = Observation()
        rows = rows.observe(
            observation, F.count(lit(1)).alias("rows"), *alias_columns(measures or {})
        )

        provider, options = FILE_FORMATS[load.file_format]
        writer = (
            rows.write.format(provider)
            .options(**options)
            .partitionBy(*load.partition_by)
        )
        data_dir = self.location / load.staged_in / _STAGED_DATA_DIR
        writer.save(data_dir.path)
        metrics = dict(observation.get)
        if not (row_count := metrics.pop("rows")):
            data_dir.remove_own()
        return replace(load, rows=row_count, notes=metrics)

    def publish(
        self,
        load: Load,
        kind: Kind = "append",
        *,
        hides: str | None = None,
        step: WriteTransaction | None = None,
        at: datetime | None = None,
    ) -> Load:
        """Commit a staged load. Fails if another load was published since it was staged.

        ``hides`` is a SQL predicate on the load and partition columns that matches the directories this load replaces.
        """
        load = _finalize_load(load, kind, hides, step, at or utc_now())
        latest = self.latest()
        if load.version != (latest.version + 1 if latest else 0):
            raise StorageError(
                f"{self.location.path} was written by another job; a table takes one writer at a time"
            )
        staging_dir = self.location / load.staged_in
        generation_dir = self.generation_folder(load.generation)
        (staging_dir / _COMMIT_MARKER_PATH).write_text(json.dumps(asdict(load)))
        if (staging_dir / _STAGED_DATA_DIR).exists():
            (staging_dir / _STAGED_DATA_DIR).move_own(
                staging_dir / f"{KIND_COLUMN}={kind}"
            )
        if load.generation == load.version:
            staged_generation_dir = self.location.new_folder(
                f"{STAGING_PREFIX}{load.version:08d}"
            )
            staging_dir.move_own(
                staged_generation_dir / _format_load_dir_name(load.version)
            )
            staged_generation_dir.move_own(
                generation_dir, _format_load_dir_name(load.version)
            )
        else:
            staging_dir.move_own(generation_dir / _format_load_dir_name(load.version))
        self._latest = load
        return load

    def _is_newest(self, load: Load) -> bool:
        """Return whether a load is the latest. Uses three existence checks, so streaming commit cost stays constant."""
        generation_dir = self.generation_folder(load.generation)
        next_version_dirs = (
            generation_dir / _format_load_dir_name(load.version + 1),
            self.generation_folder(load.version + 1),
        )
        return (
            generation_dir / _format_load_dir_name(load.version)
        ).exists() and not any(map(Location.exists, next_version_dirs))

    def _load_folders(self, versions: Iterable[int]) -> list[tuple[int, Location]]:
        """Return the generation and load directory of each version."""
        generations = [0, *self.generations()]
        generation_versions = (
            (generations[bisect_right(generations, version) - 1], version)
            for version in versions
        )
        return [
            (
                generation,
                self.generation_folder(generation) / _format_load_dir_name(version),
            )
            for generation, version in generation_versions
        ]

    def _scan(
        self, load: Load, generation: int, directories: Sequence[Location]
    ) -> DataFrame:
        provider, options = FILE_FORMATS[load.file_format]
        schema = load.stored_schema
        base_path = self.generation_folder(generation).path
        reader = (
            self.spark.read.format(provider)
            .schema(schema)
            .options(basePath=base_path, **options)
        )
        return reader.load(
            [escape_glob(directory.path) for directory in directories]
        ).select(quoted_cols(schema.names))

    def _next_load(self, incoming_schema: StructType) -> Load:
        if (latest := self.latest()) is None:
            schema = merge_schemas(None, incoming_schema, evolve=True)
            load = Load(
                0,
                self._file_format or "parquet",
                self._partition_columns(schema),
                schema.json(),
            )
        else:
            if self._file_format not in (None, latest.file_format):
                raise SchemaMismatchError(
                    f"the table is stored as {latest.file_format}, not {self._file_format}"
                )
            if (
                self._partition_by is not None
                and self._partition_columns(latest.schema) != latest.partition_by
            ):
                requested_columns = self._partition_by
                raise SchemaMismatchError(
                    f"the table is partitioned by {latest.partition_by}, not {requested_columns}"
                )
            schema = merge_schemas(
                latest.schema, incoming_schema, evolve=self.evolve_schema
            )
            load = replace(
                latest,
                version=latest.version + 1,
                schema_json=schema.json(),
                rows=0,
                notes={},
            )
        return replace(
            load,
            staged_in=self.location.new_folder(
                f"{STAGING_PREFIX}{load.version:08d}"
            ).name,
        )

    def _partition_columns(self, schema: StructType) -> list[str]:
        """Resolve the partition columns to the schema's casing, since a database's casing may differ from the job's."""
        canonical_names = {name.lower(): name for name in schema.names}
        if missing := [
            name
            for name in self._partition_by or ()
            if name.lower() not in canonical_names
        ]:
            raise SchemaMismatchError(
                f"partition column {', '.join(missing)} is not among {', '.join(schema.names)}"
            )
        return [canonical_names[name.lower()] for name in self._partition_by or ()]


def _format_load_dir_name(version: int) -> str:
    return f"{LOAD_COLUMN}={version:08d}"


def _finalize_load(
    load: Load,
    kind: Kind,
    hides: str | None,
    step: WriteTransaction | None,
    at: datetime,
) -> Load:
    """Return a staged load's commit marker, updated from the pre-commit to the post-commit table state."""
    load = replace(load, kind=kind, written_at=at.isoformat())
    if kind in ("overwrite", "fold"):
        load = replace(
            load, generation=load.version, hidden=[], changes=None, table_rows=load.rows
        )
    elif kind != "compaction":
        is_count_known = kind == "append" and load.table_rows is not None
        load = replace(
            load, table_rows=load.table_rows + load.rows if is_count_known else None
        )
    if kind not in REWRITE_KINDS:
        load = replace(load, last_change=load.version)
    if kind != "append":
        load = replace(load, last_non_append=load.version)
    if hides:
        other_predicates = [
            predicate
            for predicate in load.hidden
            if predicate.partition(" AND ")[2] != hides
        ]
        load = replace(
            load,
            hidden=[*other_predicates, f"{LOAD_COLUMN} < {load.version} AND {hides}"],
        )
    if step:
        committed_txn = CommittedTransaction(
            step.number, load.version, load.rows, load.notes
        )
        load = replace(load, steps={**load.steps, step.writer: committed_txn})
    return load
