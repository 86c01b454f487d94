"""SparkSession setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs reuse more than the default of 100 generated classes, and recompiling them is slow.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile methods above this size, which wide feature sets can produce.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Tree training runs thousands of short Python tasks, and loopback TCP can add latency to each.
    "spark.python.unix.domain.socket.enabled": "true",
    # Streaming state covers every ticket and labelled passenger, so it outgrows the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("muster").config(
        map={**DEFAULT_SPARK_CONF, **(conf_overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
