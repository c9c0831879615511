"""Job configuration models. All settings are validated here, before a job reads or writes any data."""

from typing import Annotated, Any, Literal, Self

from pydantic import BeforeValidator, Field, NonNegativeInt, model_validator

from landfall.operators.cursor import Watermark
from landfall.settings import Settings
from landfall.sources.messages import Subscription
from landfall.sources.relations import Relation
from landfall.streaming.payloads import DeadLetterQueue, PayloadFormat
from landfall.streaming.running import Streaming
from landfall.tables.retention import RetentionPolicy

KEYED_MODES = ("upsert", "insert_absent")


def _coerce_to_str(value: Any) -> Any:
    """Convert scalars to strings, since YAML parses unquoted numbers, dates and booleans as native types."""
    if isinstance(value, bool):
        return str(value).lower()
    return value if value is None or isinstance(value, list | dict) else str(value)


CoercedStr = Annotated[str, BeforeValidator(_coerce_to_str)]
NonEmptyStr = Annotated[str, Field(min_length=1)]
WriteMode = Annotated[
    Literal[
        "append", "overwrite", "ignore", "errorifexists", "upsert", "insert_absent"
    ],
    BeforeValidator(lambda mode: str(mode).lower()),
]


class Catalog(Settings):
    """Catalog registration settings: table name, tags and change feed flag."""

    table: NonEmptyStr
    database: NonEmptyStr = "default"
    enabled: bool = True
    tags: dict[str, CoercedStr] = {}
    change_feed: bool | None = None


class Target(Settings):
    """Settings for the target bronze table and the audit columns added to it.

    ``upsert`` keeps the latest row per ``key``, ordered by cursor and then ``tie_break``, and drops it if its
    ``deleted_flag`` is true. ``insert_absent`` appends one row for each new ``key``. ``stamp`` selects the timestamp
    source for ``Ingested_At``, and ``run_column`` names a column for the run number. ``compact_every`` sets the number
    of runs or micro-batches between small-file compactions.
    """

    path: NonEmptyStr
    format: Literal["parquet", "orc", "json", "avro", "delta"] = "parquet"
    mode: WriteMode = "append"
    partition_by: list[str] = []
    rebalance: bool = True
    evolve_schema: bool = False
    key: list[str] = []
    tie_break: list[str] = []
    deleted_flag: str | None = None
    stamp: Literal["spark", "database", "none"] = "spark"
    run_column: str | None = None
    compact_every: NonNegativeInt = 0
    catalog: Catalog | None = None

    @model_validator(mode="after")
    def _check(self) -> Self:
        if bool(self.key) != (self.mode in KEYED_MODES):
            raise ValueError(
                f"key is needed by, and only by, modes {' and '.join(KEYED_MODES)}"
            )
        if (self.tie_break or self.deleted_flag) and self.mode != "upsert":
            raise ValueError("tie_break and deleted_flag need mode upsert")
        if self.format == "delta" and (self.key or self.compact_every):
            raise ValueError("key and compact_every are not available for format delta")
        return self


class State(Settings):
    """The ``table`` and ``column`` that store the watermark. A table name with no slash resolves under the target."""

    table: NonEmptyStr
    column: NonEmptyStr = "last_value"


class Cursor(Settings):
    """Incremental cursor settings. The watermark is the column's maximum in bronze, or is read from ``state`` if set.

    ``start`` is used until a watermark exists. With neither, a run reads all rows, including those with a null cursor.
    ``lookback_hours`` re-reads that many hours before the previous watermark; it does not apply to ``start``.
    """

    column: NonEmptyStr
    start: Annotated[CoercedStr, Field(min_length=1)] | None = None
    state: State | None = None
    lookback_hours: NonNegativeInt = 0

    @model_validator(mode="after")
    def _check(self) -> Self:
        if self.start is None and self.state is None:
            raise ValueError("start is needed unless the mark is kept in a state table")
        return self

    def mark(self, last_value: str | None) -> Watermark | None:
        """Return the starting watermark for a run, given the last cursor value from previous runs."""
        if last_value is not None:
            return Watermark(self.column, last_value, self.lookback_hours)
        return None if self.start is None else Watermark(self.column, self.start)


class _BaseJob(Settings):
    name: NonEmptyStr
    target: Target
    retention: RetentionPolicy = RetentionPolicy()
    ledger: str | None = None

    @property
    def ledger_path(self) -> str:
        """The run ledger path, which defaults to a subdirectory of the target table."""
        return self.ledger or f"{self.target.path}/_runs/{self.name}"

    def written_paths(self) -> dict[str, str]:
        """Return the job's output paths by config key."""
        return {
            key: path.rstrip("/") for key, path in self._path_settings().items() if path
        }

    def _path_settings(self) -> dict[str, str | None]:
        return {"target.path": self.target.path, "ledger": self.ledger}

    @model_validator(mode="after")
    def _check_target(self) -> Self:
        if self.target.format == "delta" and self.retention.versions:
            raise ValueError(
                "retention.versions would have no effect on format delta, which expires by age; set hours"
            )
        key_by_path = {}
        for key, path in self.written_paths().items():
            if key_by_path.setdefault(path, key) != key:
                raise ValueError(f"{key_by_path[path]} and {key} name the same folder")
        return self


class BatchJob(_BaseJob):
    """A batch job. ``snapshot`` reads the full source on each run; ``incremental`` reads rows past the watermark."""

    kind: Literal["incremental", "snapshot"]
    source: Relation
    cursor: Cursor | None = None

    @model_validator(mode="after")
    def _check(self) -> Self:
        mode = self.target.mode
        if (self.cursor is None) == (self.kind == "incremental"):
            raise ValueError("cursor is needed by, and only by, incremental jobs")
        if self.cursor and mode not in ("append", *KEYED_MODES):
            raise ValueError(
                f"an incremental cursor conflicts with mode {mode}, which would lose rows"
            )
        if self.cursor and self.cursor.lookback_hours and mode != "insert_absent":
            raise ValueError(
                "lookback_hours fetches rows again, so it needs mode insert_absent"
            )
        if not self.cursor and mode == "upsert":
            raise ValueError("mode upsert needs a cursor to order the changes")
        if self.target.stamp == "database" and not self.source.jdbc:
            raise ValueError("stamp database needs a jdbc source")
        return self

    @property
    def state_path(self) -> str | None:
        """The path of the job's state table, or ``None`` if it has none."""
        if not (state := self.cursor and self.cursor.state):
            return None
        return (
            state.table
            if "/" in state.table
            else f"{self.target.path}/_state/{state.table}"
        )

    def _path_settings(self) -> dict[str, str | None]:
        return {**super()._path_settings(), "cursor.state.table": self.state_path}


class StreamJob(_BaseJob):
    """A streaming job that appends decoded messages. ``progress_log`` is the path of the micro-batch log table."""

    kind: Literal["stream"]
    source: Subscription
    payload: PayloadFormat
    stream: Streaming
    dead_letters: DeadLetterQueue | None = None
    progress_log: str | None = None

    @model_validator(mode="after")
    def _check(self) -> Self:
        if self.target.mode != "append":
            raise ValueError(
                f"a stream only appends, which conflicts with mode {self.target.mode}"
            )
        if self.target.stamp == "database":
            raise ValueError("stamp database needs a jdbc source")
        if (
            self.dead_letters
            and self.dead_letters.check_types
            and self.payload.format != "json"
        ):
            raise ValueError("dead_letters.check_types needs payload format json")
        return self

    def drained(self) -> Self:
        """Return a copy of the job that stops after processing all available data."""
        return self.model_copy(
            update={"stream": self.stream.model_copy(update={"until_drained": True})}
        )

    def _path_settings(self) -> dict[str, str | None]:
        return {
            **super()._path_settings(),
            "stream.checkpoint": self.stream.checkpoint,
            "dead_letters.path": self.dead_letters and self.dead_letters.path,
            "progress_log": self.progress_log,
        }


Job = BatchJob | StreamJob
