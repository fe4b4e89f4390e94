"""Maintenance jobs for an existing output directory. They read no input tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstone.plans.catalog.lookups import PRODUCTS_BY_ID
from tillstone.plans.clickstream.resharding import reshard
from tillstone.plans.defaults import RETENTION_DAYS
from tillstone.plans.search.indexing import compact_and_report
from tillstone.plans.warehouse.maintenance import (
    compact_facts,
    compact_rollup,
    delete_expired_rows,
)
from tillstone.plans.warehouse.storage import table_sizes
from tillstone.runtime.constants import values_table
from tillstone.sources.keyed import KeySet
from tillstone.sources.store import Release, Store

__all__ = [
    "compact_table",
    "expire_table",
    "fetch_products",
    "list_tables",
    "list_unused_folders",
    "reshard_tables",
    "show_table",
]

_COMPACTIONS = {
    "facts": lambda release: compact_facts(release, "facts"),
    "recent": lambda release: compact_facts(release, "recent"),
    "rollup": compact_rollup,
    "postings": compact_and_report,
    PRODUCTS_BY_ID.name: lambda release: PRODUCTS_BY_ID.rewrite(
        release, PRODUCTS_BY_ID.read(release)
    ),
}


def list_tables(spark: SparkSession, output: str) -> DataFrame:
    """List the tables in an output directory with their row counts, file counts and sizes in bytes."""
    store = Store(spark, output)
    if not store.tables():
        raise ValueError(f"no table has been published in {output}")
    return table_sizes(store, store.tables())


def show_table(spark: SparkSession, output: str, *, table: str) -> DataFrame:
    """Read a table from an output directory."""
    return Store(spark, output).read(table)


def fetch_products(
    spark: SparkSession, output: str, *, ids: Sequence[int]
) -> DataFrame:
    """Look up products in the id-keyed catalogue, skipping data that cannot contain the requested ids."""
    return PRODUCTS_BY_ID.fetch(
        Store(spark, output), KeySet(values_table(spark, zip(ids), "id bigint"))
    )


def expire_table(
    spark: SparkSession,
    output: str,
    *,
    as_of: date,
    table: str = "recent",
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Delete order lines past the retention period from a stored fact table."""
    with Release(spark, output) as release:
        delete_expired_rows(release, table, as_of, days)
    return table_sizes(release, [table])


def compact_table(spark: SparkSession, output: str, *, table: str) -> DataFrame:
    """Compact a fact table, the rollup, the search index or the id-keyed catalogue after many small writes."""
    if table not in _COMPACTIONS:
        raise ValueError(
            f"only {', '.join(_COMPACTIONS)} can be compacted, not {table!r}"
        )
    with Release(spark, output) as release:
        _COMPACTIONS[table](release)
    return table_sizes(release, [table])


def reshard_tables(spark: SparkSession, output: str, *, shards: int) -> DataFrame:
    """Redistribute the stored site events and users across a new number of shards."""
    with Release(spark, output) as release:
        reshard(release, shards)
    return list_tables(spark, output)


def list_unused_folders(spark: SparkSession, output: str) -> DataFrame:
    """List unused directories from previous or incomplete runs that are eligible for cleanup."""
    return values_table(
        spark,
        [(folder,) for folder in Store(spark, output).unused_folders()],
        "folder string",
    )
