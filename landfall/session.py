"""Spark sessions for the command line and tests. The library itself works with any session it is given."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression costs more than planning most jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Successive loads and micro-batches run the same plans. These two settings let them reuse the compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("landfall").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def runs_on_one_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def has_class(spark: SparkSession, class_name: str) -> bool:
    """Return whether a class, such as an optional connector, is on Spark's classpath."""
    loader = spark._jvm.Thread.currentThread().getContextClassLoader()
    return loader.getResource(class_name.replace(".", "/") + ".class") is not None


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    # Skip values that already match: another thread may have set them temporarily, and restoring them would leak them.
    previous_settings = {
        name: value
        for name, value in previous_settings.items()
        if value != settings[name]
    }
    for name in previous_settings:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
