"""Spark session setup. Jobs can also run on any existing session supplied by the caller."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tillstone.runtime.files import Folder
from tillstone.runtime.sizing import MAX_PARTITIONS

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Enlarge the codegen cache: jobs run many distinct plans, and streams rerun them for each micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, use the highest-throughput garbage collector and transparent huge pages where available.
_LOCAL_JVM_OPTIONS = "-XX:+UseParallelGC -Xms2g -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"

_BYTES_PER_SHUFFLE_PARTITION = 128 * 2**20
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's settings. If `master` is omitted, it comes from spark-submit."""
    builder = SparkSession.builder.appName("tillstone").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def local_session(
    cores: int,
    memory: str = "8g",
    settings: Mapping[str, str] | None = None,
    jvm_options: str = "",
) -> SparkSession:
    """Return a local-mode session with one shuffle partition per core."""
    local_settings = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": f"{_LOCAL_JVM_OPTIONS} {jvm_options}",
    }
    return build_session(f"local[{cores}]", {**local_settings, **(settings or {})})


def tune_shuffle_partitions(spark: SparkSession, folder: str) -> None:
    """Set the number of shuffle partitions from a folder's size, unless it is already configured.

    Errs on the high side, because AQE coalesces small partitions but cannot split those of an aggregation.
    """
    if spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        num_partitions = min(
            Folder(spark, folder).total_bytes() // _BYTES_PER_SHUFFLE_PARTITION,
            MAX_PARTITIONS,
        )
        spark.conf.set(
            "spark.sql.shuffle.partitions",
            max(num_partitions, spark.sparkContext.defaultParallelism),
        )


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete shuffle files after each action instead of waiting for garbage collection.

    A job that materializes each step then only needs disk space for its largest shuffle, not for all of them.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
