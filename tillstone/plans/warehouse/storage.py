"""Reports on the physical storage of the warehouse tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.functions.numbers import readable_size, safe_ratio
from tillstone.plans.defaults import AS_OF_DATE, RETENTION_DAYS
from tillstone.plans.warehouse.maintenance import store_facts
from tillstone.plans.warehouse.tables import FACTS_LAYOUT, TABLE_NAMES, load_warehouse
from tillstone.runtime.constants import values_table
from tillstone.sources.footers import column_chunks
from tillstone.sources.store import Release, Store
from tillstone.sources.tables import read_table


def column_compression_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the facts and report each column's compressed and uncompressed size."""
    return column_sizes(store_facts(spark, data_dir, output), "facts")


def column_sizes(store: Store, table: str) -> DataFrame:
    """Return the value count, byte sizes and compression ratio for each column of a stored table."""
    sizes = (
        column_chunks(store, [table])
        .groupBy("column_name")
        .agg(F.expr("sum(value_count) AS value_count"), *_byte_sums())
    )
    return _with_readable_sizes(
        sizes.withColumn("ratio", safe_ratio("raw_bytes", "compressed_bytes", 2))
    )


def table_size_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    as_of: date = AS_OF_DATE,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Load the warehouse and report row, file and byte counts for each table."""
    with Release(spark, output) as release:
        load_warehouse(release, read_table(spark, data_dir, "orders_flat"), as_of, days)
    return table_sizes(release, TABLE_NAMES)


def table_sizes(store: Store, tables: Sequence[str]) -> DataFrame:
    """Return row, file and byte counts for the given tables, including empty ones."""
    sizes = (
        column_chunks(store, tables)
        .groupBy("table_name")
        .agg(
            F.expr("sum(row_count) FILTER (WHERE column_no = 0) AS row_count"),
            F.expr("count_if(column_no = 0) AS file_count"),
            *_byte_sums(),
        )
    )
    table_names = values_table(
        store.spark, [(table,) for table in tables], "table_name string"
    )
    return _with_readable_sizes(table_names.join(sizes, "table_name", "left").fillna(0))


def partition_expiry_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    as_of: date = AS_OF_DATE,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Write the facts and report the row count, date range and expiry of each monthly partition.

    Also writes the same metrics per file to the `file_expiry` table.
    """
    with Release(spark, output) as release:
        release.replace(
            "facts", read_table(spark, data_dir, "orders_flat"), FACTS_LAYOUT
        )
        file_stats = (
            release.read("facts")
            .groupBy(
                F.expr("year(sales_month) * 100 + month(sales_month) AS partition_id"),
                F.expr("_metadata.file_path AS file"),
            )
            .agg(
                F.expr("count(*) AS row_count"),
                F.expr("min(order_date) AS min_date"),
                F.expr("max(order_date) AS max_date"),
            )
        )
        release.replace(
            "file_expiry", file_stats.selectExpr("*", *_expiry_columns(as_of, days))
        )
    partition_stats = (
        release.read("file_expiry")
        .groupBy("partition_id")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("min(min_date) AS min_date"),
            F.expr("max(max_date) AS max_date"),
            F.expr("count(*) AS file_count"),
        )
    )
    return partition_stats.selectExpr(
        "* EXCEPT (file_count)", *_expiry_columns(as_of, days), "file_count"
    )


def _expiry_columns(as_of: date, days: int) -> list[str]:
    first = f"date_add(min_date, {days})"
    last = f"date_add(max_date, {days})"
    today = f"DATE'{as_of}'"
    state = f"CASE WHEN {last} <= {today} THEN 'expired' WHEN {first} > {today} THEN 'live' ELSE 'mixed' END"
    return [
        f"{first} AS first_expiry",
        f"{last} AS last_expiry",
        f"{state} AS expiry_state",
    ]


def _byte_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("compressed_bytes", "raw_bytes")]


def _with_readable_sizes(sizes: DataFrame) -> DataFrame:
    return sizes.withColumns(
        {
            f"{kind}_text": readable_size(F.col(f"{kind}_bytes"))
            for kind in ("compressed", "raw")
        }
    )
