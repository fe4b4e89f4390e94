"""Micro-batch streaming to an output folder with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstone.runtime.files import Folder
from tillstone.runtime.scratch import scratch_scope
from tillstone.sources.schemas import SCHEMAS
from tillstone.sources.store import Release, Store
from tillstone.sources.tables import table_path

BatchStep = Callable[[Release, DataFrame], None]

# Default maximum number of files per micro-batch.
BATCH_FILES = 1000
# Number of streaming appends to a table that are compacted into one load.
MERGE_EVERY = 16


def start_stream(
    stream_df: DataFrame,
    path: str,
    name: str,
    step: BatchStep,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that applies `step` to each micro-batch, until caught up or at the trigger interval `every`.

    A batch's tables are committed atomically with its batch ID. Spark replays the last batch on restart:
    a committed batch is skipped, and an uncommitted one has left no visible output. The checkpoint is
    stored in the output folder, so the two are always kept or lost together.
    """
    spark = stream_df.sparkSession
    batch_id_key = f"{name}_batch"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark), Release(spark, path, MERGE_EVERY) as release:
            if batch_id > release.notes.get(batch_id_key, -1):
                step(release, batch_df)
                release.notes[batch_id_key] = batch_id

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{path}/_checkpoints/{name}"
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


@dataclass(frozen=True)
class TableStream:
    """A streaming job that reads the files of an input table.

    `create` initialises the `target` table if it does not exist, and `step` processes each micro-batch.
    Spark does not prune columns through `foreachBatch`, so `columns` lists those that the step needs.
    """

    source: str
    target: str
    create: Callable[[Release], None]
    step: BatchStep
    columns: tuple[str, ...] = ("*",)

    def run(
        self,
        spark: SparkSession,
        data_dir: str,
        output: str | None,
        watch: str | None,
        files: int,
        every: str | None,
    ) -> Store:
        """Process micro-batches of at most `files` files, until caught up or at the trigger interval `every`.

        The stream monitors the source table's folder in `data_dir`, unless `watch` overrides it. Input
        files must be immutable, so a table stored as a single growing file is rejected.
        """
        if files < 1:
            raise ValueError(f"a batch takes at least one file, not {files}")
        source_dir = watch or table_path(data_dir, self.source)
        if not Folder(spark, source_dir).exists():
            raise ValueError(
                f"a stream watches a folder in which files arrive, and {source_dir} is none"
            )
        with Release(spark, output) as release:
            if self.target not in release:
                self.create(release)
        stream_df = (
            spark.readStream.schema(SCHEMAS[self.source])
            .option("maxFilesPerTrigger", files)
            .parquet(source_dir)
        )
        start_stream(
            stream_df.select(*self.columns), release.path, self.target, self.step, every
        ).awaitTermination()
        return Store(spark, release.path)
