"""Readers for the shop's input tables, each a file or a folder of files at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.runtime.sizing import file_count
from tillstone.sources.schemas import SCHEMAS
from tillstone.sources.store import Store


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Columns missing from the files are read as null."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_input_or_stored(
    spark: SparkSession,
    data_dir: str,
    name: str,
    store_path: str | None,
    stored_name: str,
) -> DataFrame:
    """Read the loaded table `stored_name` if `store_path` is given, otherwise the input table `name`."""
    return (
        Store(spark, store_path).read(stored_name)
        if store_path
        else read_table(spark, data_dir, name)
    )


def read_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema inferred from its files, for schema evolution jobs."""
    return spark.read.parquet(table_path(data_dir, name))


def split_into_blocks(df: DataFrame, num_blocks: int, key: str) -> list[DataFrame]:
    """Split a file-backed DataFrame into blocks, with each row in exactly one block.

    Rows are split by source file, so each file is read only once. If there are fewer files than
    blocks, rows are split by a hash of `key` instead.
    """
    if num_blocks < 1:
        raise ValueError(f"a table is cut into at least one block, not {num_blocks}")
    split_key = "_metadata.file_path" if file_count(df) >= num_blocks else key
    block_col = F.pmod(F.xxhash64(split_key), F.lit(num_blocks))
    return [df.filter(block_col == block_id) for block_id in range(num_blocks)]
