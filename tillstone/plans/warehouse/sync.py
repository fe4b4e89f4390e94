"""Incremental sync from the shop to the warehouse, applying changed order lines instead of a full reload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.errors import IntegrityError
from tillstone.plans.shop.requests import apply_all_requests
from tillstone.plans.shop.tables import Shop, ensure_shop_stored
from tillstone.plans.warehouse.tables import (
    REBALANCED_FACTS_LAYOUT,
    ROLLUP_LAYOUT,
    SALES_ROLLUP,
    to_rollup_rows,
)
from tillstone.plans.warehouse.transfer import storable_facts
from tillstone.runtime.scratch import materialize
from tillstone.sources.store import Release

_LINE_KEY = ["order_id", "product_id"]


def sync_warehouse_with_shop(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the write requests to the stored shop, sync `facts` and `rollup`, and report change counts.

    If either table is missing, the output folder is first initialized with the shop and its facts
    as they are before the requests.
    """
    with Release(spark, output) as initial:
        if "facts" not in initial or "rollup" not in initial:
            initial.replace(
                "facts",
                storable_facts(ensure_shop_stored(initial, data_dir)),
                REBALANCED_FACTS_LAYOUT,
            )
            initial.replace(
                "rollup",
                SALES_ROLLUP.add_up(to_rollup_rows(initial.read("facts"))),
                ROLLUP_LAYOUT,
            )
    with Release(spark, initial.path) as release:
        changes = sync_facts(release, apply_all_requests(release, data_dir))

    def count_by_rollup_key(lines: DataFrame, count_col: str) -> DataFrame:
        return (
            to_rollup_rows(lines)
            .groupBy(*SALES_ROLLUP.keys)
            .agg(F.count("*").alias(count_col))
        )

    # A line whose month, category or region changes counts as removed from the old key and added to the new one.
    old_key, new_key = (
        f"array(string(trunc({side}.order_date, 'month')), {side}.category, {side}.region_name)"
        for side in ("old", "new")
    )
    key_changes = changes.filter(f"{old_key} != {new_key}")
    report = count_by_rollup_key(
        key_changes.filter("new IS NOT NULL").select("new.*"), "lines_added"
    )
    for metrics in (
        count_by_rollup_key(
            key_changes.filter("old IS NOT NULL").select("old.*"), "lines_removed"
        ),
        count_by_rollup_key(
            changes.filter(f"{old_key} = {new_key}").select("new.*"), "lines_changed"
        ),
        count_by_rollup_key(release.read("facts"), "lines_after"),
        SALES_ROLLUP.add_up(release.read("rollup")),
    ):
        report = report.join(metrics, list(SALES_ROLLUP.keys), "full")
    return report.fillna(0)


def sync_facts(release: Release, shop: Shop) -> DataFrame:
    """Sync `facts` and `rollup` with the shop and return the `old` and `new` state of each changed line.

    Inserts are appended, and only monthly partitions with deletes or updates are rewritten. The rollup
    is updated incrementally from the changes, then reconciled against the facts.
    """
    source = storable_facts(shop)
    facts = release.read("facts")
    line = F.struct(*source.columns)
    joined = facts.select(*_LINE_KEY, line.alias("old")).join(
        source.select(*_LINE_KEY, line.alias("new")), _LINE_KEY, "full"
    )
    changes = materialize(joined.filter("old IS DISTINCT FROM new"))
    if changes.isEmpty():
        return changes
    old_rows, new_rows = (
        changes.filter(F.isnotnull(side)).select(f"{side}.*") for side in ("old", "new")
    )

    months = [
        month
        for (month,) in to_rollup_rows(old_rows)
        .selectExpr("string(sales_month)")
        .distinct()
        .collect()
    ]
    unchanged = facts.filter(F.col("sales_month").cast("string").isin(months)).join(
        old_rows, _LINE_KEY, "left_anti"
    )
    release.drop_partitions("facts", "sales_month", lambda month: month in months)
    release.append(
        "facts",
        new_rows.union(unchanged.select(new_rows.columns)),
        REBALANCED_FACTS_LAYOUT,
    )

    retractions = to_rollup_rows(old_rows).withColumns(
        {name: -F.col(name) for name in SALES_ROLLUP.sums}
    )
    totals = SALES_ROLLUP.add_up(
        release.read("rollup")
        .unionByName(to_rollup_rows(new_rows))
        .unionByName(retractions)
    )
    fact_totals = materialize(
        SALES_ROLLUP.add_up(to_rollup_rows(release.read("facts")))
    )
    release.replace(
        "rollup",
        totals.join(fact_totals, list(SALES_ROLLUP.keys), "left_semi"),
        ROLLUP_LAYOUT,
    )
    if not SALES_ROLLUP.same_totals(release.read("rollup"), fact_totals):
        raise IntegrityError(
            "the updated rollup does not equal the sums of the updated facts"
        )
    return changes
