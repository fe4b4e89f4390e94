"""Materialize intermediate results as scratch tables that survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from tillstone.runtime.constants import values_table

_MAX_INLINE_ROWS = 200

_scoped_scratch_tables: ContextVar[list[str]] = ContextVar(
    "scratch tables of the current scope"
)


def new_scratch_folder(spark: SparkSession) -> str:
    """Name a new folder under the shared `spark.checkpoint.dir`.

    Only a session on a single machine may go without that setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillstone-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/tillstone-{sc.applicationId}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write `rows` to a scratch table with the given Parquet options and read it back.

    This computes the rows once, truncates the lineage and lets Spark plan later joins from the actual size.
    """
    spark = rows.sparkSession
    folder = new_scratch_folder(spark)
    rows.write.options(**options).parquet(folder)
    _scoped_scratch_tables.get([]).append(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_alone(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build`, then delete the intermediate scratch tables it created."""
    with scratch_step(spark) as materialize_result:
        return materialize_result(build())


def materialize_small(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but inline small results instead of writing files. Supports scalar columns only."""
    first_rows = rows.limit(_MAX_INLINE_ROWS + 1).collect()
    return (
        materialize(rows)
        if len(first_rows) > _MAX_INLINE_ROWS
        else values_table(rows.sparkSession, first_rows, rows.schema)
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch tables that `materialize` created within the block.

    Use this when the results are persisted elsewhere before exit, such as in a streaming micro-batch.
    """
    created_folders: list[str] = []
    token = _scoped_scratch_tables.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_tables.reset(token)
        remove_created_folders(spark, created_folders)


@contextmanager
def scratch_step(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a `scratch_scope` and yield a `materialize` function for results that must outlive it."""
    outer_context = copy_context()
    with scratch_scope(spark):
        yield lambda rows: outer_context.run(materialize, rows)


def remove_created_folders(spark: SparkSession, created_folders: list[str]) -> None:
    """Recursively delete folders. Only pass paths that the caller generated and wrote during this run."""
    for path in map(getattr(spark._jvm, "org.apache.hadoop.fs.Path"), created_folders):
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
