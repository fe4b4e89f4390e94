"""Synthetic tables for load tests. Row counts default to those of the corresponding source tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.operators.profile import table_counts
from tillstone.operators.reconcile import checksum_aggregates
from tillstone.operators.relational import union_tagged
from tillstone.plans.defaults import AS_OF
from tillstone.sources import synthetic
from tillstone.sources.store import Release
from tillstone.sources.tables import read_table


def generate_clickstream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    rows: int | None = None,
    offset: int = 0,
) -> DataFrame:
    """Write a synthetic clickstream to `events` and its user dimension to `users`, and return their join."""
    rows = read_table(spark, data_dir, "clickstream").count() if rows is None else rows
    with Release(spark, output) as release:
        release.replace("events", synthetic.site_events(spark, rows, offset))
        release.replace("users", synthetic.site_users(spark))
    events = release.read("events")
    # Safe to broadcast: the user dimension always has synthetic.SITE_USERS narrow rows.
    return events.join(F.broadcast(release.read("users")), "user_id").selectExpr(
        *events.columns, "name AS user_name", "segment"
    )


def generate_telemetry(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    rows: int | None = None,
    as_of: datetime = AS_OF,
    seed: int = 42,
) -> DataFrame:
    """Write one day of reproducible random telemetry to `metrics`."""
    rows = read_table(spark, data_dir, "host_metrics").count() if rows is None else rows
    with Release(spark, output) as release:
        release.replace("metrics", synthetic.telemetry(spark, rows, as_of, seed))
    return release.read("metrics")


def generate_shop_load_data(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    scale: float = 1.0,
    seed: int = 42,
) -> DataFrame:
    """Write synthetic packed orders, order lines, log events and products at `scale` times the source row counts.

    Returns each table's row count and checksum so that runs can be compared.
    """
    generators = {
        "orders_raw": lambda num_rows: synthetic.packed_orders(spark, num_rows),
        "orders_flat": lambda num_rows: synthetic.order_lines(spark, num_rows),
        "replica_events": lambda num_rows: union_tagged(
            {"r1": synthetic.event_batches(spark, num_rows)}, "replica_name"
        ),
        "products": lambda num_rows: synthetic.catalog(spark, num_rows, seed),
    }
    source_counts = dict(
        table_counts(
            {name: read_table(spark, data_dir, name) for name in generators}
        ).collect()
    )
    with Release(spark, output) as release:
        for name, generate in generators.items():
            release.replace(name, generate(round(source_counts[name] * scale)))
    tables = {name: release.read(name) for name in generators}
    return union_tagged(
        {name: df.agg(*checksum_aggregates(df.columns)) for name, df in tables.items()},
        "table_name",
    )
