"""Spark session builder with recommended settings. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Long-running streams checkpoint every micro-batch, so clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A refresh runs many short jobs, so planning and code generation take much of its runtime.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """The master, memory and `spark.checkpoint.dir` come from `spark-submit` or from `settings`."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**RECOMMENDED_CONF, **(settings or {})}).getOrCreate()
