"""Find rows that incremental loads on a timestamp cursor would miss, using table history instead of running them."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    element_at,
    inline,
    lit,
    struct,
)

from landfall.functions.columns import first_matching_label, is_true, quoted_col
from landfall.functions.times import time_literal


class CursorAudit:
    """Simulate incremental loads at the times in ``runs``, plus a final run that sees every row.

    Each run sees the rows that became visible before its run time. Watermarks never decrease, so a row is loaded by the
    first run that sees it or not at all, and the maximum cursor value per run is enough to derive every watermark.
    """

    def __init__(
        self,
        rows: DataFrame,
        cursor: str,
        visible_at: str,
        runs: Sequence[datetime],
        start: datetime,
    ):
        missed_run_flags = (
            (quoted_col(visible_at) >= time_literal(run_time)).cast("int")
            for run_time in runs
        )
        self.rows = rows.withColumn("first_run", sum(missed_run_flags, lit(1)))
        self.cursor = quoted_col(cursor)
        self.start = start

        max_cursor_by_run = dict(
            self.rows.groupBy("first_run").agg(F.max(self.cursor)).collect()
        )
        self.marks = [start]
        for run_number in range(1, len(runs) + 1):
            self.marks.append(
                max(self.marks[-1], max_cursor_by_run.get(run_number) or start)
            )

    def missed_rows(self) -> DataFrame:
        """Return the rows that a strict ``cursor > watermark`` filter never loads.

        Includes ``first_run``, that run's watermark as ``mark``, and the ``reason``.
        """
        cursor, watermark = self.cursor, col("mark")
        reasons = {
            "null_cursor": cursor.isNull(),
            "before_start": cursor <= time_literal(self.start),
            "tie": cursor == watermark,
            "late": cursor < watermark,
        }
        return (
            self.rows.withColumn("mark", _first_run_time(self.marks))
            .filter(~is_true(cursor > watermark))
            .withColumn("reason", first_matching_label(reasons))
        )

    def compare_lookbacks(self, lookback_hours: Sequence[int]) -> DataFrame:
        """Return ``landed_rows``, ``missed_rows`` and the total read cost, ``fetched_rows``, per ``lookback_hours``."""
        return self.rows.agg(
            array(*map(self._outcome, lookback_hours)).alias("outcomes")
        ).select(inline("outcomes"))

    def _outcome(self, lookback_hours: int) -> Column:
        # Until a row has been loaded, runs read from the start value with no lookback.
        lower_bounds = [
            (
                watermark - timedelta(hours=lookback_hours)
                if watermark > self.start
                else watermark
            )
            for watermark in self.marks
        ]
        loaded_count = count_if(self.cursor > _first_run_time(lower_bounds))
        fetched_counts = (
            count_if(
                (col("first_run") <= run_number)
                & (self.cursor > time_literal(lower_bound))
            )
            for run_number, lower_bound in enumerate(lower_bounds, 1)
        )
        return struct(
            lit(lookback_hours).alias("lookback_hours"),
            loaded_count.alias("landed_rows"),
            (count("*") - loaded_count).alias("missed_rows"),
            sum(fetched_counts).alias("fetched_rows"),
        )


def _first_run_time(time_per_run: Sequence[datetime]) -> Column:
    return element_at(array(*map(time_literal, time_per_run)), col("first_run"))
