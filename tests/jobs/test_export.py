from decimal import Decimal

from tests.support.awkward_rows import EXPORT_CASES, make_export_row
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    fetch_sql_rows,
)
from tests.support.tables import stored_rows, write_tables
from tillstone.plans import export
from tillstone.plans.export import sql
from tillstone.plans.export.normalization import TABLES
from tillstone.sources.store import Store


def test_unpack_keeps_valid_orders_and_rerun_overwrites_both_outputs(
    spark, data_dir, output, tmp_path
):
    order_lines_df = export.unpack_order_export(spark, data_dir, output)
    assert_matches_sql(order_lines_df, sql.ACCEPTED_LINES, data_dir)
    assert_rows_equal(
        order_lines_df.filter("order_id = 1").select(
            "line_no", "product_name", "product_price", "quantity", "line_amount"
        ),
        [
            (1, "Cable", Decimal("1.01"), 2, Decimal("2.02")),
            (2, "Cable", Decimal("0.99"), 1, Decimal("0.99")),
            (3, "Hub", 7, 3, 21),
        ],
    )
    assert len(stored_rows(Store(spark, output), "rejected_orders")) == len(
        fetch_sql_rows(data_dir, sql.REJECTED_ORDERS)
    )

    export.unpack_order_export(
        spark, write_tables(tmp_path / "next", orders_raw=[make_export_row(77)]), output
    )
    assert [
        row["order_id"] for row in stored_rows(Store(spark, output), "order_lines")
    ] == [77]
    assert stored_rows(Store(spark, output), "rejected_orders") == []


def test_rejected_rows_report_first_validation_failure(spark, data_dir):
    rejects_df = export.order_export_rejects(spark, data_dir)
    assert_matches_sql(rejects_df, sql.REJECTED_ORDERS, data_dir)
    reasons = {row[:-2]: row[-2:] for row in collect_rows(rejects_df)}
    for row, reason in EXPORT_CASES:
        assert reasons.get(tuple(row.values()), [None])[0] == reason, row
    assert reasons[tuple(make_export_row(None).values())] == ("null_field", 2)


def test_second_normal_form_keeps_address_on_order(spark, data_dir, output):
    assert_matches_sql(
        export.split_order_export(spark, data_dir, output),
        sql.NORMALIZED_ORDERS,
        data_dir,
    )
    expected_items = fetch_sql_rows(
        data_dir,
        f"SELECT order_id, product_id, quantity, price_at_order FROM ({sql.NORMALIZED_ITEMS})",
    )
    assert_rows_equal(
        [row.values() for row in stored_rows(Store(spark, output), "order_items")],
        expected_items,
    )


def test_normalized_tables_have_dense_ids_in_key_order(
    spark, data_dir, output, as_if_large
):
    assert_matches_sql(
        export.normalize_order_export(spark, data_dir, output),
        sql.NORMALIZED_ITEMS,
        data_dir,
    )
    store = Store(spark, output)
    row_counts = {
        row["table_name"]: row["row_count"] for row in stored_rows(store, "row_counts")
    }
    assert row_counts == {table: len(stored_rows(store, table)) for table in TABLES}


def test_end_to_end_pipeline_produces_sales_rollup(spark, data_dir, output):
    assert_matches_sql(
        export.export_to_sales_report(spark, data_dir, output),
        sql.EXPORT_SALES,
        data_dir,
    )
    store = Store(spark, output)
    assert {*TABLES, "rejected_orders", "facts", "rollup"} <= set(store.names())
    assert store.number == 1
    assert all(
        "/sales_month=" in partition_dir for partition_dir in store.folders("facts")
    )


def test_emails_with_conflicting_phones(spark, data_dir):
    assert_matches_sql(
        export.email_phone_audit(spark, data_dir), sql.PHONES_PER_EMAIL, data_dir
    )


def test_identity_groups_link_transitively_and_ignore_placeholders(spark, tmp_path):
    def make_contact(email, phone):
        return make_export_row(1, customer_email=email, customer_phone=phone)

    chained = [
        make_contact(f" Link{n:02d}@test.example", f"+999 ({n + offset})")
        for n in range(40)
        for offset in (0, 1)
    ]
    at_limit = [make_contact(f"family{n:02d}@test.example", "555") for n in range(20)]
    over_limit = [
        make_contact(f"guest{n:02d}@test.example", "0-0-0") for n in range(21)
    ]
    unlinked = [
        make_contact("a@test.example", "n/a"),
        make_contact("b@test.example", "-"),
        make_contact("c@test.example", None),
        make_contact(" ", "555"),
    ]
    input_dir = write_tables(
        tmp_path, orders_raw=chained + at_limit * 2 + over_limit + unlinked
    )
    groups_df = export.customer_identity_groups(spark, input_dir)
    assert_matches_sql(groups_df, sql.IDENTITY_GROUPS, input_dir)
    assert {row[1:] for row in collect_rows(groups_df) if row[2] > 1} == {
        ("link00@test.example", 40),
        ("family00@test.example", 20),
    }
