"""Sales warehouse tables: the fact table, a copy of its recent rows, and the monthly rollup."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.operators.relational import union_tagged
from tillstone.operators.rollup import Rollup
from tillstone.plans.defaults import AS_OF_DATE, RETENTION_DAYS
from tillstone.sources.layout import Layout
from tillstone.sources.schemas import SCHEMAS
from tillstone.sources.store import Release, Store
from tillstone.sources.tables import read_table

_SALES_MONTH = "trunc(order_date, 'month')"

FACTS_LAYOUT = Layout(
    partition_by=("sales_month",),
    sort_by=(
        "category",
        "date(order_datetime)",
        "hour(order_datetime)",
        "order_status",
    ),
    derived={"sales_month": _SALES_MONTH},
)
# For shuffled input, where every task holds a few rows from every monthly partition.
REBALANCED_FACTS_LAYOUT = replace(FACTS_LAYOUT, exchange="balanced")

SALES_ROLLUP = Rollup(
    ("sales_month", "category", "region_name"),
    {"total_qty": "bigint", "total_sales": "decimal(22,2)"},
)
ROLLUP_SCHEMA = "sales_month date, category string, region_name string, total_qty bigint, total_sales decimal(22,2)"
ROLLUP_LAYOUT = Layout(sort_by=SALES_ROLLUP.keys)

TABLE_NAMES = ("facts", "recent", "rollup")
LOADED_FILES_TABLE = "loaded_files"


def load_sales_warehouse(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    as_of: date = AS_OF_DATE,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Load order lines into `facts`, `recent` and `rollup`, and report monthly totals for each table."""
    with Release(spark, output) as release:
        load_warehouse(release, read_table(spark, data_dir, "orders_flat"), as_of, days)
    tables = {
        name: (
            release.read(name)
            if name == "rollup"
            else to_rollup_rows(release.read(name))
        )
        for name in TABLE_NAMES
    }
    monthly_rollup = Rollup(("table_name", "sales_month"), SALES_ROLLUP.sums)
    return monthly_rollup.add_up(
        union_tagged(tables, "table_name"), F.expr("count(*) AS row_count")
    )


def load_warehouse(release: Release, lines: DataFrame, as_of: date, days: int) -> None:
    """Fully reload the warehouse from order lines read from files."""
    create_warehouse(release)
    insert_lines(release, lines, as_of, days)
    record_loaded_files(release, lines)


def record_loaded_files(release: Release, lines: DataFrame) -> None:
    """Record a load's source files so that a stream reading the same folder skips them."""
    release.replace(LOADED_FILES_TABLE, lines.select("_metadata.file_path").distinct())


def warehouse_totals(store: Store) -> DataFrame:
    """Return the totals of `facts`, `recent` and `rollup` by month, category and region."""
    keys = list(SALES_ROLLUP.keys)
    facts = SALES_ROLLUP.add_up(to_rollup_rows(store.read("facts")), F.count("*"))
    recent = store.read("recent").groupBy(keys).agg(F.expr("count(*) AS recent_rows"))
    rollup = SALES_ROLLUP.add_up(store.read("rollup")).toDF(
        *keys, "rollup_qty", "rollup_sales"
    )
    fact_totals = facts.toDF(*keys, "fact_rows", "fact_qty", "fact_sales")
    return fact_totals.join(recent, keys, "full").join(rollup, keys, "full").fillna(0)


def create_warehouse(release: Release) -> None:
    """Create empty `facts`, `recent` and `rollup` tables, replacing any existing ones."""
    release.create("facts", SCHEMAS["orders_flat"], FACTS_LAYOUT)
    release.create("recent", SCHEMAS["orders_flat"], FACTS_LAYOUT)
    release.create("rollup", ROLLUP_SCHEMA)
    release.drop(LOADED_FILES_TABLE)


def insert_lines(release: Release, lines: DataFrame, as_of: date, days: int) -> None:
    """Append a block of order lines to all three tables, excluding expired lines from `recent`."""
    release.append("facts", lines, FACTS_LAYOUT)
    release.append(
        "recent",
        lines.filter(F.col("order_date") > last_expired_date(as_of, days)),
        FACTS_LAYOUT,
    )
    feed_rollup(release, lines)


def feed_rollup(release: Release, lines: DataFrame) -> None:
    """Append the partial aggregates for a block of order lines to the stored rollup."""
    release.append("rollup", SALES_ROLLUP.add_up(to_rollup_rows(lines)), ROLLUP_LAYOUT)


def read_rollup(store: Store) -> DataFrame:
    """Return sales by month, category and region, using only the stored partial aggregates."""
    return aggregate_sales(store.read("rollup"))


def aggregate_sales(df: DataFrame) -> DataFrame:
    """Aggregate rows in the rollup schema, casting sales to the decimal type used in reports."""
    return Rollup(
        SALES_ROLLUP.keys, {**SALES_ROLLUP.sums, "total_sales": "decimal(18,2)"}
    ).add_up(df)


def to_rollup_rows(lines: DataFrame) -> DataFrame:
    """Project order lines onto the rollup columns without aggregating."""
    return lines.selectExpr(
        f"{_SALES_MONTH} AS sales_month",
        "category",
        "region_name",
        "quantity AS total_qty",
        "line_total AS total_sales",
    )


def last_expired_date(as_of: date, days: int) -> date:
    """Return the inclusive retention cutoff. A row expires `days` days after its date."""
    return as_of - timedelta(days=days)
