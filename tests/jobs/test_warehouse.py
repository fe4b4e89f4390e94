from collections import Counter
from datetime import date, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet
import pytest

from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    fetch_sql_rows,
)
from tests.support.tables import (
    assert_files_sorted,
    list_data_files,
    read_rows,
    stored_rows,
)
from tillstone.errors import IntegrityError
from tillstone.operators.rollup import Rollup
from tillstone.plans import publishing, warehouse
from tillstone.plans.clickstream import sql as clickstream_sql
from tillstone.plans.shop.tables import read_shop
from tillstone.plans.warehouse import sql
from tillstone.plans.warehouse.maintenance import compact_rollup, delete_expired_rows
from tillstone.plans.warehouse.sync import sync_facts
from tillstone.plans.warehouse.tables import read_rollup
from tillstone.sources.store import Release, Store


def fact_order(row: dict) -> tuple:
    return (
        row["category"],
        row["order_datetime"].replace(minute=0, second=0, microsecond=0),
        row["order_status"],
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (warehouse.top_products, sql.BEST_SELLERS),
        (warehouse.monthly_category_sales, sql.CATEGORY_SALES),
        (warehouse.regional_sales, sql.REGIONAL_SALES),
        (warehouse.order_value_quantiles, sql.ORDER_VALUE_QUANTILES),
        (warehouse.customer_email_summary, sql.CUSTOMERS_BY_EMAIL_SUBSTRING),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_report_matches_sql(spark, data_dir, job, statement):
    assert_matches_sql(job(spark, data_dir), statement, data_dir)


def test_quantiles_are_null_for_empty_input(spark, empty_dir):
    assert collect_rows(warehouse.order_value_quantiles(spark, empty_dir)) == [
        (0, None, None, None)
    ]


def test_load_writes_three_sorted_tables(spark, data_dir, output):
    assert_matches_sql(
        warehouse.load_sales_warehouse(spark, data_dir, output),
        sql.WAREHOUSE_CONTENTS,
        data_dir,
    )
    for table in ("facts", "recent"):
        assert_files_sorted(Store(spark, output), table, fact_order)


def test_csv_transfer_preserves_text(spark, data_dir, output):
    assert_matches_sql(
        warehouse.shop_to_flat_transfer(spark, data_dir, output),
        sql.FLATTENED_SHOP,
        data_dir,
    )
    store = Store(spark, output)
    assert [
        (row["order_id"], row["product_id"])
        for row in stored_rows(store, "oversized_items")
    ] == [(-2, -2)]
    assert all(
        file.read_text("utf-8").startswith("order_date,order_datetime,")
        for file in list_data_files(store, "facts_csv", "csv")
    )
    assert_files_sorted(store, "facts", fact_order)


def test_retention_rewrites_only_the_boundary_month(spark, data_dir, output):
    assert_matches_sql(
        warehouse.expire_old_order_lines(spark, data_dir, output),
        sql.RETENTION_BY_MONTH,
        data_dir,
    )
    store = Store(spark, output)
    load_by_month = {path[-10:]: path.split("/")[-2] for path in store.folders("facts")}
    assert min(load_by_month) == "2026-03-01"
    assert (
        load_by_month["2026-04-01"]
        == load_by_month["2026-05-01"]
        != load_by_month["2026-03-01"]
    )
    assert min(row["order_date"] for row in stored_rows(store, "facts")) == date(
        2026, 3, 4
    )
    assert sorted(Path(output).rglob("*.parquet")) == list_data_files(store, "facts")

    with Release(spark, output) as rerun_release:
        delete_expired_rows(rerun_release, "facts", date(2026, 6, 1), 90)
    assert Store(spark, output).number == store.number

    with Release(spark, output) as month_end_release:
        delete_expired_rows(month_end_release, "facts", date(2026, 4, 30), 30)
    assert (
        min(path[-10:] for path in month_end_release.folders("facts")) == "2026-04-01"
    )


def test_rollup_matches_facts_before_and_after_compaction(
    spark, data_dir, output, monkeypatch
):
    assert_matches_sql(
        warehouse.monthly_region_sales(spark, data_dir, output, blocks=4),
        sql.SALES_VS_ROLLUP,
        data_dir,
    )
    uncompacted_store = Store(spark, output)
    assert len(uncompacted_store.folders("rollup")) == 4

    with monkeypatch.context() as patch, pytest.raises(IntegrityError), Release(
        spark, output
    ) as release:
        patch.setattr(Rollup, "same_totals", lambda *args: False)
        compact_rollup(release)
    assert Store(spark, output).folders("rollup") == uncompacted_store.folders("rollup")

    with Release(spark, output) as release:
        compacted_df = compact_rollup(release)
    partial_counts = Counter(
        (row["sales_month"], row["category"], row["region_name"])
        for row in stored_rows(uncompacted_store, "rollup")
    )
    assert {
        row[:3]: row.partials_merged for row in compacted_df.collect()
    } == partial_counts
    assert_matches_sql(read_rollup(release), sql.REGIONAL_SALES, data_dir)
    row_counts = {
        row["stage"]: row["row_count"]
        for row in stored_rows(release, "compaction_report")
    }
    assert row_counts == {
        "before": len(stored_rows(uncompacted_store, "rollup")),
        "after": len(fetch_sql_rows(data_dir, sql.REGIONAL_SALES)),
    }


def test_reclaim_storage_keeps_only_live_rows_and_unmanaged_files(
    spark, data_dir, output
):
    unmanaged_file = Path(output, "recent", "notes.txt")
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("kept")
    report = warehouse.reclaim_warehouse_storage(spark, data_dir, output).collect()
    expected = {
        (table, month): row_count
        for table, month, row_count, *_ in fetch_sql_rows(
            data_dir, sql.WAREHOUSE_CONTENTS
        )
    }
    assert len(report) == 3 * len({month for _, month in expected})
    for (
        table,
        month,
        rows_before,
        rows_after,
        rows_in_files,
        bytes_before,
        bytes_after,
    ) in report:
        assert (
            rows_before == expected[table.replace("recent", "facts"), month]
            and bytes_before > 0
        )
        assert rows_after == rows_in_files == expected.get((table, month), 0)
        files = Path(output, table).glob(f"*/sales_month={month}/*.parquet")
        assert bytes_after == sum(file.stat().st_size for file in files)
    assert unmanaged_file.exists() and Store(spark, output).unused_folders() == []


def test_incremental_sync_matches_full_reload(spark, data_dir, output):
    assert_matches_sql(
        warehouse.sync_warehouse_with_shop(spark, data_dir, output),
        sql.SYNCED_LINES,
        data_dir,
    )
    store = Store(spark, output)
    assert_matches_sql(
        store.read("facts").drop("sales_month"),
        sql.FLATTENED_SHOP_AFTER_REQUESTS,
        data_dir,
    )
    with Release(spark, output) as rerun_release:
        assert sync_facts(rerun_release, read_shop(spark, data_dir, output)).isEmpty()
    assert Store(spark, output).number == store.number


def test_reports_are_published_from_stored_tables_only(spark, data_dir, output):
    def fetch_report_rows(
        report_name: str, statement: str, columns: str, rank_expr: str = "rank_no"
    ) -> list[tuple]:
        return fetch_sql_rows(
            data_dir,
            f"SELECT '{report_name}', {rank_expr}, {columns} FROM ({statement})",
        )

    def fetch_rows_ranked_by_key(
        report_name: str, statement: str, first_key: str, second_key: str, columns: str
    ) -> list[tuple]:
        return fetch_report_rows(
            report_name,
            statement,
            f"{first_key} || '|' || {second_key}, {columns}",
            f"rank() OVER (ORDER BY {first_key}, {second_key})",
        )

    segment_key_expr = "segment || '|' || event_type"
    category_keys = ("sales_month", "category")
    customer_keys = ("customer_id", "customer_email")
    expected = [
        *fetch_report_rows(
            "top_products",
            sql.BEST_SELLERS,
            "product_id || '|' || product_name, sold_qty, revenue",
        ),
        *fetch_rows_ranked_by_key(
            "monthly_category_sales",
            sql.CATEGORY_SALES,
            *category_keys,
            "sold_qty, revenue",
        ),
        *fetch_rows_ranked_by_key(
            "customer_email_summary",
            sql.CUSTOMERS_BY_EMAIL_SUBSTRING,
            *customer_keys,
            "orders_count, revenue",
        ),
        *fetch_report_rows(
            "order_value_quantiles",
            sql.ORDER_VALUE_QUANTILES,
            "'p99', order_count, p99_order_value",
            "1",
        ),
        *fetch_report_rows(
            "top_users",
            clickstream_sql.TOP_USERS,
            "user_id::VARCHAR, event_count, NULL",
        ),
        *fetch_report_rows(
            "top_pages", clickstream_sql.TOP_PAGES, "page_url, visits, NULL"
        ),
        *fetch_report_rows(
            "segment_activity",
            clickstream_sql.SEGMENT_ACTIVITY,
            f"{segment_key_expr}, event_count, NULL",
        ),
    ]
    assert_rows_equal(
        publishing.publish_stored_reports(spark, data_dir, output), expected
    )
    assert_rows_equal(
        publishing.publish_stored_reports(spark, "nowhere", output, store=output),
        expected,
    )
    [file] = list_data_files(Store(spark, output), "top_pages", "csv")
    assert file.read_text().startswith("rank_no\tpage_url\tvisits\n")
    with pytest.raises(KeyError, match="no table"):
        publishing.publish_stored_reports(
            spark, data_dir, output, store=f"{output}/empty"
        )


def test_compacted_fact_files_do_not_overlap(spark, data_dir, output):
    report = {
        stage: sizes
        for stage, *sizes in collect_rows(
            warehouse.compact_sales_facts(spark, data_dir, output)
        )
    }
    assert report["after"][0] < report["before"][0]
    assert (
        report["after"][1]
        == report["before"][1]
        == len(read_rows(data_dir, "orders_flat"))
    )
    files = list_data_files(Store(spark, output), "facts")
    sort_keys = [
        (file.parent.name, fact_order(row))
        for file in files
        for row in pyarrow.parquet.ParquetFile(file).read().to_pylist()
    ]
    assert all(previous <= current for previous, current in pairwise(sort_keys))


def test_column_sizes_are_consistent_with_data_files(spark, data_dir, tmp_path):
    output = str(tmp_path / "a folder with spaces")
    report = warehouse.column_compression_report(spark, data_dir, output).collect()
    order_lines = read_rows(data_dir, "orders_flat")
    assert {row.column_name: row.value_count for row in report} == dict.fromkeys(
        order_lines[0], len(order_lines)
    )
    assert (
        0
        < sum(row.compressed_bytes for row in report)
        <= sum(
            file.stat().st_size
            for file in list_data_files(Store(spark, output), "facts")
        )
    )
    for row in report:
        assert row.ratio == pytest.approx(
            row.raw_bytes / row.compressed_bytes, abs=0.005001
        )


def test_table_size_report_includes_empty_table(spark, data_dir, output):
    report = {
        row[0]: row[1:]
        for row in collect_rows(
            warehouse.table_size_report(spark, data_dir, output, as_of=date(2030, 1, 1))
        )
    }
    assert report["recent"] == (0, 0, 0, 0, "0.00 B", "0.00 B")
    assert report["facts"][:2] == (
        len(read_rows(data_dir, "orders_flat")),
        len(list_data_files(Store(spark, output), "facts")),
    )
    assert report["rollup"][0] == len(fetch_sql_rows(data_dir, sql.REGIONAL_SALES))


def test_partition_expiry(spark, data_dir):
    dates_by_month = {}
    for line in read_rows(data_dir, "orders_flat"):
        dates_by_month.setdefault(
            line["order_date"].year * 100 + line["order_date"].month, []
        ).append(line["order_date"])
    retention = timedelta(90)
    state_by_month = {202603: "mixed"}
    expected = [
        (
            month,
            len(dates),
            min(dates),
            max(dates),
            min(dates) + retention,
            max(dates) + retention,
            state_by_month.get(month, "live" if month > 202603 else "expired"),
            1,
        )
        for month, dates in dates_by_month.items()
    ]
    assert_rows_equal(warehouse.partition_expiry_report(spark, data_dir), expected)
