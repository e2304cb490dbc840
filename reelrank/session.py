"""SparkSession setup and a helper for running independent actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The jobs add no per-session JARs, so artifact isolation would only slow down compilation of generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Iterative and streaming jobs plan the same short queries repeatedly, so use a larger codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a SparkSession. Defaults only affect performance; ``overrides`` and ``spark-submit`` take precedence."""
    override_pairs = list((overrides or {}).items())
    # Start the JVM first: spark-submit settings live there, and only a SparkConf created afterwards loads them.
    # A JVM launched from Python runs in shell mode, which would enable console progress bars.
    SparkContext._ensure_initialized(
        conf=SparkConf()
        .set("spark.ui.showConsoleProgress", "false")
        .setAll(override_pairs)
    )
    conf = SparkConf().setAppName(app_name).setAll(override_pairs)
    for key, value in SESSION_DEFAULTS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local or local-cluster mode."""
    return spark.sparkContext.master.partition("[")[0] in ("local", "local-cluster")


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions in a thread pool to improve executor utilization."""
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
