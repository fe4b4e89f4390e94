"""Bucketed tables, which Spark can group and join on the bucket key without a shuffle."""

import hashlib

from pyspark.sql import DataFrame

from tillstone.sources.store import Release


def write_bucketed(
    release: Release, name: str, df: DataFrame, key: str, num_buckets: int
) -> DataFrame:
    """Write one sorted file per bucket as the export `name`, and return the bucketed table.

    Spark only reads bucketing metadata from a catalog, so the files are registered as an external table.
    There is one catalog entry per output folder and name. Replacing it does not delete the previous files.
    """
    table_name = f"{name}_{hashlib.sha256(release.path.encode()).hexdigest()[:32]}"
    release.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
    writer = (
        df.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    writer.saveAsTable(
        table_name, "parquet", path=release.export_folder(name), compression="zstd"
    )
    return release.spark.table(table_name)
