"""Spark session helpers with defaults tuned for these jobs. The jobs also run on any other session."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    # Spark regenerates the plan description after every stage, and nothing here uses the verbose format.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Checkpoints inherit their plan's size estimate, which is inflated after a join and triggers needless Bloom filters.
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
    # Sketches and packed sequences are small, so a task can hold many groups before using sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Epochs, batches and incremental loads rerun the same plans, so avoid recompiling their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs about a dozen JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "fieldseries",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` under ``spark-submit``, which sets it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULT_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
