"""Publish the standard sales and site reports as files, using only the stored tables."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillstone.operators.numbering import with_dense_ids
from tillstone.operators.relational import union_tagged
from tillstone.plans import clickstream, warehouse
from tillstone.plans.clickstream.reports import build_user_dimension
from tillstone.plans.clickstream.shards import reload_sharded
from tillstone.plans.defaults import AS_OF_DATE, RETENTION_DAYS, SHARDS
from tillstone.plans.warehouse.tables import load_warehouse
from tillstone.runtime.threads import ActionPool
from tillstone.sources.delimited import publish_report
from tillstone.sources.store import Release
from tillstone.sources.tables import read_tables

__all__ = ["publish_stored_reports"]


class Report(NamedTuple):
    """A report job and the SQL expressions that map its rows to the overview's key, count and amount."""

    job: Callable[..., DataFrame]
    entry: tuple[str, ...]
    tally: str
    amount: str = "NULL"
    row_no: str | None = "rank_no"


# Reports with `row_no=None` are numbered in the sort order of their `entry` columns.
REPORTS = (
    Report(
        warehouse.top_products, ("product_id", "product_name"), "sold_qty", "revenue"
    ),
    Report(
        warehouse.monthly_category_sales,
        ("sales_month", "category"),
        "sold_qty",
        "revenue",
        row_no=None,
    ),
    Report(
        warehouse.customer_email_summary,
        ("customer_id", "customer_email"),
        "orders_count",
        "revenue",
        row_no=None,
    ),
    Report(
        warehouse.order_value_quantiles,
        ("'p99'",),
        "order_count",
        "p99_order_value",
        row_no="1",
    ),
    Report(clickstream.top_users, ("user_id",), "event_count"),
    Report(clickstream.top_pages, ("page_url",), "visits"),
    Report(clickstream.segment_activity, ("segment", "event_type"), "event_count"),
)


def publish_stored_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    store: str | None = None,
) -> DataFrame:
    """Write all sales and site reports as TSV files, and return a combined overview of their rows.

    Reports read the warehouse and shards in `store`. If it is omitted, these are first loaded into
    the output directory. All previous reports are replaced in a single atomic commit.
    """
    store = store or _load(spark, data_dir, output)

    def publish(report: Report) -> DataFrame:
        published = publish_report(
            release, report.job.__name__, report.job(spark, data_dir, store=store)
        )
        numbered = (
            published
            if report.row_no
            else with_dense_ids(published, report.entry, "row_no")
        )
        return numbered.selectExpr(
            f"int({report.row_no or 'row_no'}) AS row_no",
            f"concat_ws('|', {', '.join(report.entry)}) AS entry",
            f"{report.tally} AS tally",
            f"CAST({report.amount} AS decimal(22,2)) AS amount",
        )

    with Release(spark, output) as release, ActionPool(spark) as pool:
        overview = {
            report.job.__name__: df
            for report, df in zip(REPORTS, pool.map(publish, REPORTS))
        }
    return union_tagged(overview, "report_name")


def _load(spark: SparkSession, data_dir: str, output: str | None) -> str:
    order_lines, events, customers = read_tables(
        spark, data_dir, "orders_flat", "clickstream", "shop_customers"
    )
    with Release(spark, output) as release:
        load_warehouse(release, order_lines, AS_OF_DATE, RETENTION_DAYS)
        reload_sharded(release, "events", events, SHARDS)
        reload_sharded(release, "users", build_user_dimension(customers), SHARDS)
    return release.path
