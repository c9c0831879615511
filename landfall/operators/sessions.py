"""Sessionization of rows by key and inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from landfall.functions.times import epoch_micros, time_bucket


def sessionize(df: DataFrame, key: str, ts_col: str, gap: timedelta) -> DataFrame:
    """Group each key's rows into sessions in which consecutive rows are at most ``gap`` apart.

    Returns each session's key, ``first_ts``, ``last_ts`` and row count (``records``). Rows with a null key or
    timestamp are dropped.

    Rows in the same time bucket of width ``gap`` always share a session, so they are pre-aggregated. This limits the
    window to one row per bucket, even for a hot key.
    """
    grouped = df.dropna(subset=[key, ts_col]).groupBy(
        key, time_bucket(epoch_micros(col(ts_col)), gap)
    )
    agg_df = grouped.agg(
        F.min(ts_col).alias("first_ts"),
        F.max(ts_col).alias("last_ts"),
        count("*").alias("records"),
    )
    return merge_sessions(agg_df, key, gap)


def merge_sessions(sessions_df: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Merge sessions with the same key that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy(key).orderBy("first_ts")
    previous_max_ts = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions_df.withColumn("_opens", col("first_ts") > previous_max_ts + gap)
        .withColumn("_session", count_if("_opens").over(window))
        .groupBy(key, "_session")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("records").alias("records"),
        )
        .drop("_session")
    )
