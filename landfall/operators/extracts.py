"""Repeated full extracts of one table: their changes, their history, and lookups into them."""

from collections.abc import Sequence
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    format_string,
    inline,
    lag,
    lead,
    lit,
    raise_error,
    row_number,
    struct,
    to_json,
    when,
)

from landfall.frames import small_frame
from landfall.functions.columns import quoted_cols, quoted_col
from landfall.operators.joins import skew_join
from landfall.operators.ordered import (
    RunningAggregate,
    materialize_range_slices,
    with_running_aggregates,
)
from landfall.workspace import materialize


class Snapshots:
    """Rows of several extracts, told apart by ``version_column``.

    All columns but that and the key are *attributes*. They compare exactly, and null equals null. An extract that
    holds a key twice makes the change feed and the history fail. So their windows, which are partitioned by key, hold
    no more rows than there are extracts.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Sequence[str],
        version_column: str,
        versions: Sequence[Any] | None = None,
    ):
        self.rows = rows
        self.key = list(key)
        self.version_column = version_column
        self.attributes = [
            name for name in rows.columns if name not in (*key, version_column)
        ]
        self._given_versions = versions

    @cached_property
    def versions(self) -> list[Any]:
        """The version column's values, oldest first. Pass them in where an extract may be empty."""
        if self._given_versions is not None:
            return list(self._given_versions)
        return sorted(version for (version,) in self._distinct_versions().collect())

    def extract(self, position: int) -> DataFrame:
        """One extract by position, from 0 for the oldest or from -1 for the newest. Empty if there is none."""
        if not -len(self.versions) <= position < len(self.versions):
            return self.rows.limit(0)
        return self.rows.filter(
            quoted_col(self.version_column) == self.versions[position]
        )

    def change_feed(self) -> DataFrame:
        """What turns each extract into the next: ``insert``, ``delete``, ``update_preimage``, ``update_postimage``.

        ``commit_version`` numbers the extracts from 0 and ``commit_date`` is the newer one's. All versions are compared
        in a single shuffle: each row looks at its key's previous and next appearance.
        """
        number = col("_number")
        state = col("_state")
        previous = col("_previous")

        def change(
            condition: Column, kind: str, values: Column, in_next: bool = False
        ) -> Column:
            commit = (
                (number + 1, col("_next_version"))
                if in_next
                else (number, col("_version"))
            )
            fields = zip(
                (*commit, lit(kind), values),
                ("commit_version", "commit_date", "change_type", "_values"),
            )
            return when(
                condition, struct(*(value.alias(name) for value, name in fields))
            )

        changes = array(
            change(previous.isNull(), "insert", state),
            change(previous != state, "update_preimage", previous),
            change(previous != state, "update_postimage", state),
            change(col("_vanishes"), "delete", state, in_next=True),
        )
        feed = (
            self._with_neighbours()
            .select(*quoted_cols(self.key), inline(changes))
            .filter("change_type IS NOT NULL")
        )
        return feed.select(
            *quoted_cols(self.key),
            "commit_version",
            "commit_date",
            "change_type",
            "_values.*",
        )

    def history(self) -> DataFrame:
        """One row per key and stretch of consecutive extracts without a change; ``valid_to`` is exclusive."""
        version = col("_version")
        following = col("_next_version")
        starts = ~col("_previous").eqNullSafe(col("_state"))
        in_order = Window.partitionBy(quoted_cols(self.key)).orderBy("_number")
        # Keep the rows at which a stretch starts or after which the key vanishes: the next such row ends a stretch.
        events = (
            self._with_neighbours()
            .withColumn("_starts", starts)
            .filter(col("_starts") | col("_vanishes"))
        )
        ended_by_next = lead(when(col("_starts"), version).otherwise(following)).over(
            in_order
        )
        stretches = events.withColumn(
            "_end", when(col("_vanishes"), following).otherwise(ended_by_next)
        )
        return stretches.filter("_starts").select(
            *quoted_cols(self.key),
            version.alias("valid_from"),
            col("_end").alias("valid_to"),
            col("_end").isNull().alias("is_current"),
            "_state.*",
        )

    def as_of(
        self,
        events: DataFrame,
        time: Column,
        attributes: Sequence[str],
        found: str = "found",
    ) -> DataFrame:
        """Give each event the extract in force at its time, whether that holds its key, and the key's attributes.

        The extract is worked out once per distinct time, which turns the as-of join into two equi-joins.
        """
        timed = events.withColumn("_time", time)
        moments = (
            timed.select("_time")
            .dropna()
            .unionByName(
                self._distinct_versions().withColumn("_time", col("_version")),
                allowMissingColumns=True,
            )
        )
        moments = materialize(
            moments.groupBy("_time").agg(F.max("_version").alias("_own"))
        )
        moments = materialize_range_slices(moments, [], ["_time"])
        moments = with_running_aggregates(
            moments, [], ["_time"], _earlier=RunningAggregate(F.max, col("_own"))
        )
        in_force = materialize(
            moments.select(
                "_time", coalesce("_own", "_earlier").alias(self.version_column)
            )
        )

        on = [*self.key, self.version_column]
        states = self.rows.select(
            *quoted_cols([*on, *attributes]), lit(True).alias(found)
        )
        joined = skew_join(
            skew_join(timed, in_force, ["_time"], "left").drop("_time"),
            states,
            on,
            "left",
        )
        return joined.withColumn(found, col(found).isNotNull())

    def _distinct_versions(self) -> DataFrame:
        found = self.rows.select(quoted_col(self.version_column).alias("_version"))
        if self._given_versions is None:
            return found.distinct()
        return small_frame(
            self.rows.sparkSession, zip(self._given_versions), found.schema.toDDL()
        )

    def _calendar(self) -> DataFrame:
        """One row per extract: its ``_version``, ``_number`` and ``_next_version``. Stored, so its size is known."""
        in_order = Window.partitionBy(col("_version").isNull()).orderBy("_version")
        number = row_number().over(in_order).cast("long") - 1
        places = {"_number": number, "_next_version": lead("_version").over(in_order)}
        return materialize(self._distinct_versions().withColumns(places))

    def _with_neighbours(self) -> DataFrame:
        """Each row's ``_state``, its key's ``_previous`` one in the extract before, and whether it ``_vanishes``."""
        number = col("_number")
        in_order = Window.partitionBy(quoted_cols(self.key)).orderBy(number)
        states = self.rows.select(
            *quoted_cols(self.key),
            quoted_col(self.version_column).alias("_version"),
            struct(*quoted_cols(self.attributes)).alias("_state"),
        )
        numbered = skew_join(states, self._calendar(), ["_version"])
        key_text = to_json(struct(*quoted_cols(self.key)))
        refusal = raise_error(
            format_string("extract number %d holds key %s twice", number, key_text)
        )
        extracts_back = number - lag(number).over(in_order)
        previous = when(extracts_back == 0, refusal).when(
            extracts_back == 1, lag("_state").over(in_order)
        )
        vanishes = ~lead("_version").over(in_order).eqNullSafe(col("_next_version"))
        return numbered.withColumns({"_previous": previous, "_vanishes": vanishes})
