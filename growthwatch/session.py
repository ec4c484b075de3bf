"""Spark session setup and the default configuration for all jobs."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    # Joins on a hot key rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Numeric overflow must fail the job instead of producing null.
    "spark.sql.ansi.enabled": "true",
    # Clean up intermediate checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A monthly close generates more classes than the default codegen cache holds, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression doubles the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Logs a warning with a stack trace for every glob path, such as those used to read multi-version tables.
_NOISY_LOGGER = "org.apache.spark.sql.execution.streaming.sinks.FileStreamSink"


def build_session(
    app_name: str = "growthwatch", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The master and cluster size come from `spark-submit` or `settings`."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    spark._jvm.org.apache.logging.log4j.core.config.Configurator.setLevel(
        _NOISY_LOGGER, "ERROR"
    )
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit.

    Settings already at the requested value are skipped, so overlapping blocks in other threads do not leak overrides.
    """
    original_values = {
        key: current
        for key, value in settings.items()
        if (current := spark.conf.get(key, None)) != value
    }
    try:
        for key in original_values:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
