"""SparkSession setup tuned for these jobs. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # A contract makes thousands of Column API calls, and capturing call sites doubles their cost.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A contract compiles to about ten generated classes; keep them cached for the next batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

SQL_DEFAULTS = {
    # The JVM does not JIT-compile larger methods, so wide contracts run faster as several small ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep deduplication state (message ids) on disk, and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with ``settings``, applying :data:`SQL_DEFAULTS` to unset keys."""
    spark = SparkSession.builder.config(
        map=_STARTUP_CONFIG | dict(settings or {})
    ).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
