"""Spark session defaults for the CLI. Jobs can also run in a user-provided session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_or_create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("countyloom").config(
        map=DEFAULTS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
