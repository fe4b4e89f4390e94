"""Table size statistics, read from Parquet footers without scanning any rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.operators.relational import union_tagged
from tillstone.sources.store import Store

_CHUNK_SCHEMA = """
    table_name string, file string, column_no int, column_name string, row_count bigint,
    value_count bigint, compressed_bytes bigint, raw_bytes bigint"""


def column_chunks(store: Store, tables: Sequence[str]) -> DataFrame:
    """Return value counts and byte sizes per table, file and column. Footers are read on the executors."""

    def read_footers(batches):
        import pyarrow
        import pyarrow.parquet

        for batch in batches:
            for file_info in batch.to_pylist():
                footer = pyarrow.parquet.read_metadata(file_info["file"])
                row_groups = [
                    footer.row_group(index) for index in range(footer.num_row_groups)
                ]
                yield pyarrow.RecordBatch.from_pylist(
                    [
                        {
                            **file_info,
                            "column_no": pyarrow.scalar(index, pyarrow.int32()),
                            "column_name": footer.schema.column(index).path,
                            "row_count": footer.num_rows,
                            "value_count": sum(
                                group.column(index).num_values for group in row_groups
                            ),
                            "compressed_bytes": sum(
                                group.column(index).total_compressed_size
                                for group in row_groups
                            ),
                            "raw_bytes": sum(
                                group.column(index).total_uncompressed_size
                                for group in row_groups
                            ),
                        }
                        for index in range(footer.num_columns)
                    ]
                )

    files_df = union_tagged(
        {table: _list_data_files(store, table) for table in tables}, "table_name"
    )
    # Spark plans one task per 128 MB of input, but only the footers are read, so coalesce to fewer tasks.
    num_tasks = store.spark.sparkContext.defaultParallelism
    return files_df.coalesce(num_tasks).mapInArrow(read_footers, _CHUNK_SCHEMA)


def _list_data_files(store: Store, table: str) -> DataFrame:
    """List a table's files as Arrow-compatible URIs, rewriting Hadoop's s3a and s3n schemes to s3."""
    files_df = store.spark.read.load(
        store.folders(table), "binaryFile", pathGlobFilter="*.parquet"
    )
    return files_df.select(
        F.regexp_replace("_metadata.file_path", "^s3[an]:", "s3:").alias("file")
    )
