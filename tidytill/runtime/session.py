"""SparkSession configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Iterative jobs and long-running streams checkpoint often, so clean up stale checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile larger methods, so skip whole-stage codegen above this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A job runs hundreds of small plans, which streams and iterative jobs execute repeatedly.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Disable per-session class loaders to avoid remote class lookups during code compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The tuning does not affect results."""
    builder = SparkSession.builder.appName("tidytill").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
