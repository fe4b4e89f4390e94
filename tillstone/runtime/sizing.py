"""Size estimates for choosing between query plans. They use file sizes and do not trigger Spark jobs."""

from pyspark.sql import DataFrame, SparkSession

# Compressed input size that one task can handle, even if its rows are later exploded.
TASK_INPUT_BYTES = 16 * 2**20
# Above this partition count, shuffle overhead outweighs the cost of larger tasks.
MAX_PARTITIONS = 100_000


def input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of a DataFrame's source tables."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def file_count(df: DataFrame) -> int:
    """Return the number of input files without fetching their names from the JVM."""
    return len(df._jdf.inputFiles())


def can_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast join threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def sample_fraction(df: DataFrame, target_bytes: int, min_fraction: float) -> float:
    """Return the sampling fraction that covers about `target_bytes` of input, clamped to [`min_fraction`, 1]."""
    return min(max(target_bytes / max(input_bytes(df), 1), min_fraction), 1.0)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions for a join or aggregation."""
    return spark._jconf.numShufflePartitions()


def task_count(df: DataFrame, share: float = 1) -> int:
    """Return a task count scaled to input size, at least one per core. `share` is the fraction of input read."""
    num_tasks = min(
        int(_estimated_bytes(df) * share) // TASK_INPUT_BYTES, MAX_PARTITIONS
    )
    return max(df.sparkSession.sparkContext.defaultParallelism, num_tasks)


def repartition_for_parallelism(df: DataFrame, *key: str) -> DataFrame:
    """Repartition a small input so that expensive per-row work uses all cores.

    Partitions by the unique `key` if given, otherwise round-robin. Large inputs are returned without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, *key)
        if _estimated_bytes(df) < cores * TASK_INPUT_BYTES
        else df
    )


def _estimated_bytes(df: DataFrame) -> int:
    """Estimate the input size in bytes.

    Spark reports `Long.MaxValue` for a source of unknown size. In that case, assume `TASK_INPUT_BYTES`
    per shuffle partition.
    """
    size = input_bytes(df)
    if size < 2**62:
        return size
    return shuffle_partitions(df.sparkSession) * TASK_INPUT_BYTES
