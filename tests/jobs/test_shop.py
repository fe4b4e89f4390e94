import re
from collections import Counter
from datetime import datetime

import pytest

from tests.support.awkward_rows import PLACE_ORDER_CASES
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    get_query_plan,
    collect_rows,
    find_table_scans,
    fetch_sql_rows,
)
from tests.support.tables import read_rows, stored_rows, write_tables
from tillstone.plans import shop
from tillstone.plans.export.validation import explode_order_lines
from tillstone.plans.shop import requests, sql
from tillstone.plans.shop.reports import denormalize_orders
from tillstone.plans.shop.requests import full_join_shop
from tillstone.plans.shop.tables import TABLE_NAMES, read_shop
from tillstone.sources.schemas import SCHEMAS
from tillstone.sources.store import Store


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (shop.order_details, sql.ORDER_DETAILS),
        (shop.pack_orders, sql.DENORMALIZED_ORDERS),
        (shop.top_products_from_items, sql.BEST_SELLERS),
        (shop.items_by_name_pattern, sql.ITEMS_NAMED_LIKE_PATTERN),
        (shop.duplicate_key_audit, sql.DUPLICATE_KEYS),
        (shop.order_total_audit, sql.MISMATCHED_ORDER_TOTALS),
        (shop.orphan_audit, sql.MISSING_PARENTS),
        (shop.extract_addresses, sql.ORDER_ADDRESSES),
        (shop.shop_table_counts, sql.TABLE_COUNTS),
        (shop.refresh_view_after_orders, sql.VIEW_REFRESH),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_sql_when_hot_keys_are_split(
    spark, data_dir, as_if_large, job, statement
):
    assert_matches_sql(job(spark, data_dir), statement, data_dir)


@pytest.mark.parametrize(
    ("job", "statement", "table", "order"),
    [
        (
            shop.monthly_product_sales_view,
            sql.MONTHLY_PRODUCT_SALES,
            "monthly_product_sales",
            ("sales_month", "product_name"),
        ),
        (
            shop.latest_active_orders,
            sql.LATEST_ACTIVE_ORDERS,
            "active_orders",
            ("order_date",),
        ),
        (
            shop.lookup_customers_by_email,
            sql.CUSTOMERS_BY_EMAIL,
            "customers_by_email",
            ("email",),
        ),
    ],
    ids=["sales_view", "active_orders", "customers"],
)
def test_materialized_tables_are_sorted_across_files(
    spark, data_dir, output, job, statement, table, order
):
    assert_matches_sql(job(spark, data_dir, output), statement, data_dir)
    sort_keys = [
        [row[column] for column in order]
        for row in stored_rows(Store(spark, output), table)
    ]
    assert sort_keys == sorted(sort_keys)


def test_exploding_denormalized_orders_restores_items(spark, samples):
    tables = read_shop(spark, str(samples / "sf0.01"))
    tables = tables._replace(
        products=tables.products.filter(
            "NOT contains(title, ',') AND title = trim(title)"
        )
    )
    columns = ["order_id", "product_name", "quantity"]
    items_df = tables.detailed_items().select(*columns, "price_at_order")
    assert_rows_equal(
        explode_order_lines(denormalize_orders(tables)).select(
            *columns, "product_price"
        ),
        collect_rows(items_df),
    )


def test_place_orders_is_atomic_and_idempotent(spark, data_dir, output):
    outcomes_df = shop.place_orders(spark, data_dir, output)
    assert_matches_sql(outcomes_df, sql.PLACEMENT_OUTCOMES, data_dir)
    outcome_by_request = {row[0]: row[1] for row in collect_rows(outcomes_df)}
    assert [
        outcome_by_request[request["request_id"]] for request, _ in PLACE_ORDER_CASES
    ] == [outcome for _, outcome in PLACE_ORDER_CASES]

    store = Store(spark, output)
    placed_count = Counter(outcome_by_request.values())["placed"]
    assert (
        len(stored_rows(store, "shop_orders"))
        == len(read_rows(data_dir, "shop_orders")) + placed_count
    )
    assert (
        len(stored_rows(store, "rejected_requests"))
        == len(outcome_by_request) - placed_count
    )
    new_items = [
        tuple(row.values())
        for row in stored_rows(store, "order_items")
        if row["order_id"] < -100
    ]
    assert sorted(new_items) == [
        (-113, -3, 2**32 - 2, 0, "Free"),
        (-101, -3, 5, 0, "Free"),
        (-101, -2, 3, 10, "Twin"),
    ]

    typed_items_df = spark.read.schema(SCHEMAS["order_items"]).parquet(
        *store.folders("order_items")
    )
    assert_rows_equal(typed_items_df.filter("order_id < -100"), new_items)

    assert (
        shop.place_orders(spark, data_dir, output)
        .filter("outcome = 'placed'")
        .isEmpty()
    )
    for table in ("shop_orders", "order_items"):
        assert len(stored_rows(Store(spark, output), table)) == len(
            stored_rows(store, table)
        )


def test_jobs_sharing_a_store_see_earlier_writes(spark, data_dir, output):
    shop.place_orders(spark, data_dir, output)
    shop.update_order_status(spark, data_dir, output)
    shop.backfill_name_snapshots(spark, data_dir, output)
    shop.delete_orders_and_customers(spark, data_dir, output)
    assert_matches_sql(
        full_join_shop(read_shop(spark, data_dir, output)),
        sql.JOINED_SHOP_AFTER_REQUESTS,
        data_dir,
    )
    details_df = shop.order_details(
        spark, data_dir, order_ids=[-101, -113], store=output
    )
    assert_rows_equal(
        details_df.select("order_id", "quantity"),
        [(-101, 5), (-101, 3), (-113, 2**32 - 2)],
    )
    orphans = {
        row[:2] for row in collect_rows(shop.orphan_audit(spark, data_dir, output))
    }
    assert orphans <= {row[:2] for row in fetch_sql_rows(data_dir, sql.MISSING_PARENTS)}


def test_requests_apply_atomically_and_quarantine_orphan_items(
    spark, data_dir, tmp_path, output, monkeypatch
):
    def raise_interrupted(*args):
        raise InterruptedError

    tables = {
        name: read_rows(data_dir, name) for name in (*TABLE_NAMES, "order_requests")
    }
    orphan_item = {**tables["order_items"][0], "order_id": -101}
    input_dir = write_tables(
        tmp_path, **{**tables, "order_items": [*tables["order_items"], orphan_item]}
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(requests, "write_status_changes", raise_interrupted)
        shop.apply_order_requests(spark, input_dir, output)
    assert_matches_sql(
        shop.apply_order_requests(spark, input_dir, output),
        sql.JOINED_SHOP_AFTER_REQUESTS,
        input_dir,
    )
    assert stored_rows(Store(spark, output), "displaced_items") == [orphan_item]


def test_lookups_on_existing_index_push_down_filters_and_write_nothing(
    spark, data_dir, output
):
    shop.latest_active_orders(spark, data_dir, output)
    shop.lookup_customers_by_email(spark, data_dir, output)
    store = Store(spark, output)
    customer = read_rows(data_dir, "shop_customers")[3]

    latest_df = shop.latest_active_orders(spark, "nowhere", k=1, index=output)
    assert (
        collect_rows(latest_df)
        == sorted(fetch_sql_rows(data_dir, sql.LATEST_ACTIVE_ORDERS))[:1]
    )
    assert re.search(
        r"PartitionFilters: .*\(month_no#\d+ = \d+\)",
        *find_table_scans("active_orders", get_query_plan(latest_df)),
    )

    customers_df = shop.lookup_customers_by_email(
        spark, "nowhere", emails=[customer["email"], "nobody"], index=output
    )
    assert_rows_equal(
        customers_df.select("email", "customer_id"),
        [(customer["email"], customer["customer_id"]), ("nobody", None)],
    )
    assert re.search(
        r"PushedFilters: .*In\(email",
        *find_table_scans("customers_by_email", get_query_plan(customers_df)),
    )
    assert Store(spark, output).number == store.number


def test_status_update_applies_latest_valid_request(spark, data_dir, output):
    merged_df = shop.update_order_status(spark, data_dir, output)
    assert_matches_sql(merged_df, sql.MERGED_STATUSES, data_dir)
    expected = {row[0]: row for row in fetch_sql_rows(data_dir, sql.MERGED_STATUSES)}
    assert expected[-1] == (-1, "new", "shipped", 21, True)

    store = Store(spark, output)
    expected_orders = [
        {**order, "status": expected[order["order_id"]][2]}.values()
        for order in read_rows(data_dir, "shop_orders")
    ]
    assert_rows_equal(
        [row.values() for row in stored_rows(store, "shop_orders")], expected_orders
    )
    assert {row["order_id"] for row in stored_rows(store, "changed_orders")} == {
        order_id for order_id, row in expected.items() if row[4]
    }
    rejected = stored_rows(store, "rejected_status_requests")
    reasons = {
        row["request_id"]: row["reason"] for row in rejected if row["request_id"] < 100
    }
    assert reasons == {
        22: "bad_status",
        24: "unknown_order",
        25: "unknown_order",
        26: "bad_status",
    }


def test_deletes_cascade_to_items_and_are_blocked_by_orders(spark, data_dir, output):
    assert_matches_sql(
        shop.delete_orders_and_customers(spark, data_dir, output),
        sql.DELETION_OUTCOMES,
        data_dir,
    )
    outcomes = fetch_sql_rows(data_dir, sql.DELETION_OUTCOMES)
    assert {
        ("customer", -2, "deleted", 0),
        ("customer", -1, "blocked", 2),
        ("order", -1, "deleted", 3),
    } <= set(outcomes)
    deleted_keys = {row[:2] for row in outcomes if row[2] == "deleted"}
    for table, entity in (
        ("shop_orders", "order"),
        ("order_items", "order"),
        ("shop_customers", "customer"),
    ):
        remaining_rows = [
            row.values()
            for row in read_rows(data_dir, table)
            if (entity, row[f"{entity}_id"]) not in deleted_keys
        ]
        assert_rows_equal(
            [row.values() for row in stored_rows(Store(spark, output), table)],
            remaining_rows,
        )


def test_backfill_reports_items_still_missing_a_name(spark, data_dir, output):
    assert_matches_sql(
        shop.backfill_name_snapshots(spark, data_dir, output),
        sql.BACKFILLED_ITEMS,
        data_dir,
    )
    store = Store(spark, output)
    expected = [row[:-1] for row in fetch_sql_rows(data_dir, sql.BACKFILLED_ITEMS)]
    assert_rows_equal(
        [row.values() for row in stored_rows(store, "order_items")], expected
    )
    assert_rows_equal(
        [row.values() for row in stored_rows(store, "items_without_name")],
        [row for row in expected if row[-1] is None],
    )


def test_backfill_adds_missing_snapshot_column(spark, data_dir, tmp_path):
    input_dir = write_tables(tmp_path, products=read_rows(data_dir, "products"))
    connect_duckdb(data_dir).execute(
        f"COPY (SELECT * EXCLUDE product_name_snapshot FROM order_items) TO '{input_dir}/order_items.parquet'"
    )
    backfilled_df = shop.backfill_name_snapshots(spark, input_dir).filter(
        "order_id IN (-4, -99)"
    )
    assert_rows_equal(
        backfilled_df.select("order_id", "product_name_snapshot", "updated"),
        [(-4, "Twin", True), (-99, None, False)],
    )


def test_renames_update_only_items_of_renamed_products(spark, data_dir, output):
    assert_matches_sql(
        shop.propagate_product_renames(spark, data_dir, output),
        sql.RENAMED_ITEMS,
        data_dir,
    )
    new_names = {row[1]: row[3] for row in fetch_sql_rows(data_dir, sql.RENAMED_ITEMS)}
    assert new_names[-2] == "Twin " and -3 not in new_names
    store = Store(spark, output)
    expected_items = [
        {
            **item,
            "product_name_snapshot": new_names.get(
                item["product_id"], item["product_name_snapshot"]
            ),
        }.values()
        for item in read_rows(data_dir, "order_items")
    ]
    assert_rows_equal(
        [row.values() for row in stored_rows(store, "order_items")], expected_items
    )
    assert (
        new_names.items()
        <= {row["id"]: row["title"] for row in stored_rows(store, "products")}.items()
    )


def test_constraint_audit_counts_violating_rows(spark, data_dir):
    violations = {
        (table, constraint): row_count
        for table, constraint, row_count in collect_rows(
            shop.shop_constraint_audit(spark, data_dir)
        )
    }
    items = read_rows(data_dir, "order_items")
    title_counts = Counter(row["title"] for row in read_rows(data_dir, "products"))
    orphan_count = sum(
        row_count
        for relation, _, row_count in fetch_sql_rows(data_dir, sql.MISSING_PARENTS)
        if relation == "item_order"
    )
    assert violations["products", "unique id"] == 0
    assert violations["products", "unique title"] == sum(
        count for count in title_counts.values() if count > 1
    )
    assert violations["order_items", "check quantity > 0"] == sum(
        item["quantity"] <= 0 for item in items
    )
    assert violations["order_items", "not null product_name_snapshot"] == sum(
        item["product_name_snapshot"] is None for item in items
    )
    assert violations["order_items", "order_id in shop_orders.order_id"] == orphan_count


def test_table_statistics_cover_every_column(spark, data_dir):
    def format_value(value) -> str:
        if isinstance(value, bool):
            return str(value).lower()
        return str(
            value.replace(microsecond=0) if isinstance(value, datetime) else value
        )

    column_stats = {
        row[:2]: row[2:] for row in collect_rows(shop.table_statistics(spark, data_dir))
    }
    for table in TABLE_NAMES:
        rows = read_rows(data_dir, table)
        for column in rows[0]:
            values = [row[column] for row in rows if row[column] is not None]
            row_count, null_count, approx_distinct, min_value, max_value = (
                column_stats.pop((table, column))
            )
            assert (row_count, null_count, min_value, max_value) == (
                len(rows),
                len(rows) - len(values),
                format_value(min(values)),
                format_value(max(values)),
            )
            assert approx_distinct == pytest.approx(len(set(values)), rel=0.05, abs=1)
    assert not column_stats
