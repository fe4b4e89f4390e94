import threading
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import plain_search
from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.plain_catalog import (
    validate_change,
    deduplicate_and_sort_changes,
    parse_json,
    replay_changes,
)
from tests.support.plain_search import ReferenceIndex
from tests.support.random_feed import generate_change_feed
from tests.support.tables import (
    assert_files_sorted,
    read_rows,
    stored_rows,
    write_file,
    write_tables,
)
from tillstone import streaming
from tillstone.plans import warehouse
from tillstone.plans.warehouse.maintenance import compact_rollup
from tillstone.plans.warehouse.sql import REGIONAL_SALES, WAREHOUSE_TOTALS
from tillstone.plans.warehouse.tables import feed_rollup, read_rollup
from tillstone.search.index import DOCUMENTS, SearchIndex
from tillstone.sources.schemas import SCHEMAS
from tillstone.sources.store import Release, Store
from tillstone.streaming import batches, sql


def append_file(input_dir: Path, table_name: str, rows: list[dict]) -> str:
    """Write the rows as a new part file in the table's directory."""
    table_dir = input_dir / f"{table_name}.parquet"
    write_file(
        table_dir / f"part-{len(list(table_dir.glob('*')))}.parquet", table_name, rows
    )
    return str(input_dir)


def append_files(
    input_dir: Path, table_name: str, rows: list[dict], num_files: int
) -> str:
    """Append the rows as `num_files` part files, preserving row order."""
    for i in range(num_files):
        append_file(
            input_dir,
            table_name,
            rows[len(rows) * i // num_files : len(rows) * (i + 1) // num_files],
        )
    return str(input_dir)


@pytest.fixture
def crash(monkeypatch):
    """Return a runner that fails a streaming job in its first micro-batch, just before or after it is published."""

    def run_until_crash(job, *args, published: bool, **kwargs) -> None:
        class CrashingRelease(Release):
            def __exit__(self, *exc_info):
                if threading.current_thread() is threading.main_thread():
                    return super().__exit__(*exc_info)
                for table in self.names():
                    self.folders(table)
                if published:
                    super().__exit__(*exc_info)
                raise InterruptedError("made-up stop")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up stop"
        ):
            patch.setattr(batches, "Release", CrashingRelease)
            job(*args, **kwargs)

    return run_until_crash


def test_rollup_counts_each_batch_exactly_once_across_crashes_and_compaction(
    spark, data_dir, output, tmp_path, crash
):
    input_dir = append_files(
        tmp_path, "orders_flat", read_rows(data_dir, "orders_flat"), 3
    )
    crash(
        streaming.stream_sales_rollup,
        spark,
        input_dir,
        output,
        published=False,
        batch_files=1,
    )
    crash(
        streaming.stream_sales_rollup,
        spark,
        input_dir,
        output,
        published=True,
        batch_files=1,
    )
    with Release(spark, output) as release:
        compact_rollup(release)
    assert_matches_sql(
        streaming.stream_sales_rollup(spark, input_dir, output, batch_files=1),
        REGIONAL_SALES,
        data_dir,
    )
    assert Store(spark, output).notes["rollup_batch"] == 2


def test_rejects_single_file_source_because_appends_would_be_missed(spark, data_dir):
    with pytest.raises(ValueError, match="watches a folder"):
        streaming.stream_sales_rollup(spark, data_dir)


@pytest.mark.parametrize(
    ("load", "loaded_lines"),
    [
        (warehouse.load_sales_warehouse, 200),
        (warehouse.load_sales_warehouse, None),
        (warehouse.monthly_region_sales, 200),
    ],
    ids=["part", "everything", "rollup_alone"],
)
def test_stream_after_batch_load_does_not_double_count(
    spark, data_dir, output, tmp_path, load, loaded_lines
):
    order_lines = read_rows(data_dir, "orders_flat")
    input_dir = append_files(
        tmp_path / "the inbox", "orders_flat", order_lines[:loaded_lines], 2
    )
    load(spark, input_dir, output)
    if loaded_lines:
        append_file(
            tmp_path / "the inbox", "orders_flat", order_lines[loaded_lines - 10 :]
        )
    assert_matches_sql(
        streaming.stream_sales_rollup(spark, input_dir, output),
        REGIONAL_SALES,
        input_dir,
    )
    if load is warehouse.load_sales_warehouse:
        assert_matches_sql(
            streaming.stream_sales_warehouse(spark, input_dir, output),
            WAREHOUSE_TOTALS,
            input_dir,
        )


def test_long_running_stream_compacts_loads_into_tiers(
    spark, data_dir, output, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "MERGE_EVERY", 3)
    input_dir = append_files(
        tmp_path, "clickstream", read_rows(data_dir, "clickstream"), 13
    )
    event_counts_df = streaming.stream_clickstream_ingest(
        spark, input_dir, output, batch_files=1
    )
    assert_matches_sql(event_counts_df, sql.EVENTS_PER_SHARD_AND_DAY, data_dir)
    store = Store(spark, output)
    load_ids = {
        path.split("/load=")[1].split("/")[0] for path in store.folders("events")
    }
    assert (store.number, sorted(load_id.split("-")[0] for load_id in load_ids)) == (
        14,
        ["tier0", "tier1", "tier2"],
    )
    assert_files_sorted(
        store, "events", lambda row: (row["user_id"], row["event_time"])
    )


def test_ingest_picks_up_new_files_after_restart(
    spark, data_dir, output, tmp_path, crash
):
    events = read_rows(data_dir, "clickstream")
    input_dir = append_file(tmp_path, "clickstream", events[500:])
    crash(streaming.stream_clickstream_ingest, spark, input_dir, output, published=True)
    append_file(tmp_path, "clickstream", events[:500])
    assert_matches_sql(
        streaming.stream_clickstream_ingest(spark, input_dir, output),
        sql.EVENTS_PER_SHARD_AND_DAY,
        data_dir,
    )


def test_running_stream_publishes_each_micro_batch(spark, data_dir, output, tmp_path):
    order_lines = read_rows(data_dir, "orders_flat")
    append_file(tmp_path, "orders_flat", order_lines[:100])
    stream_df = spark.readStream.schema(SCHEMAS["orders_flat"]).parquet(
        f"{tmp_path}/orders_flat.parquet"
    )
    query = batches.start_stream(
        stream_df, output, "rollup", feed_rollup, every="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert Store(spark, output).number == 1
        remaining_df = spark.createDataFrame(order_lines[100:], SCHEMAS["orders_flat"])
        remaining_df.coalesce(1).write.parquet(
            f"{tmp_path}/orders_flat.parquet", mode="append"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(read_rollup(Store(spark, output)), REGIONAL_SALES, data_dir)


def test_windows_include_late_samples_and_ignore_replayed_batch(
    spark, data_dir, output, tmp_path, crash
):
    input_dir = append_files(
        tmp_path, "host_metrics", read_rows(data_dir, "host_metrics"), 2
    )
    crash(
        streaming.stream_metric_windows,
        spark,
        input_dir,
        output,
        published=True,
        batch_files=1,
    )
    assert_matches_sql(
        streaming.stream_metric_windows(spark, input_dir, output),
        sql.SLIDING_HOURS,
        data_dir,
    )


def test_redelivered_changes_do_not_duplicate_alerts(spark, data_dir, output, tmp_path):
    changes = read_rows(data_dir, "product_changes")
    searches = read_rows(data_dir, "saved_searches")
    input_dir = write_tables(tmp_path, saved_searches=searches)
    append_file(tmp_path, "product_changes", changes[20:])
    append_file(tmp_path, "product_changes", changes[:70])
    documents = [
        (change, validate_change(change)[1])
        for change in deduplicate_and_sort_changes(changes)
        if change["op"] in ("insert", "replace")
    ]
    expected = [
        (
            change["change_id"],
            hit["id"],
            change["product_id"],
            hit["user_id"],
            hit["channel"],
        )
        for change, document in documents
        for hit in plain_search.percolate(searches, document)
    ]
    assert expected
    assert_rows_equal(
        streaming.stream_product_alerts(spark, input_dir, output, batch_files=1),
        expected,
    )
    rejected_ids = sorted(
        row["change_id"]
        for row in stored_rows(Store(spark, output), "alerts_rejected_changes")
    )
    assert rejected_ids == [
        change["change_id"]
        for change in deduplicate_and_sort_changes(changes)
        if validate_change(change)[0]
    ]


def test_index_handles_late_and_duplicate_changes(
    spark, data_dir, output, tmp_path, crash, monkeypatch
):
    monkeypatch.setattr(batches, "MERGE_EVERY", 2)
    generated_products, generated_changes = generate_change_feed(seed=2)
    products = read_rows(data_dir, "products") + generated_products
    changes = read_rows(data_dir, "product_changes") + generated_changes
    input_dir = write_tables(tmp_path, products=products)
    append_files(tmp_path, "product_changes", changes, 3)
    crash(
        streaming.stream_index_updates,
        spark,
        input_dir,
        output,
        published=True,
        batch_files=1,
    )
    postings_df = streaming.stream_index_updates(
        spark, input_dir, output, batch_files=1
    )

    expected = ReferenceIndex(replay_changes(products, changes))
    store = Store(spark, output)
    assert_rows_equal(postings_df, expected.postings())
    assert_rows_equal(
        SearchIndex(store).terms,
        [(term, *expected.counts(term)) for term in expected.positions],
    )
    assert SearchIndex(store).document_count == len(expected.documents)
    documents = DOCUMENTS.read(store).drop("written_by").collect()
    assert len(documents) == len(expected.documents)
    assert {
        row.id: {**row.asDict(), "tags": parse_json(row.tags)} for row in documents
    } == expected.documents
