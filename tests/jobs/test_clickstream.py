import random
from datetime import timedelta

import pytest

from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    get_query_plan,
    collect_rows,
)
from tests.support.tables import (
    assert_files_sorted,
    list_data_files,
    read_rows,
    stored_rows,
    write_tables,
)
from tillstone.errors import IntegrityError
from tillstone.functions.hashing import shard_of
from tillstone.plans import clickstream
from tillstone.plans.clickstream import resharding, sql
from tillstone.plans.clickstream.shards import reload_sharded
from tillstone.sources.store import Release, Store


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (clickstream.top_users, sql.TOP_USERS),
        (clickstream.top_pages, sql.TOP_PAGES),
        (clickstream.segment_activity, sql.SEGMENT_ACTIVITY),
        (clickstream.vip_event_count, sql.VIP_EVENTS),
        (clickstream.top_user_placement, sql.TOP_USER_PLACEMENT),
        (clickstream.reshard_plan, sql.ROWS_TO_MOVE),
        (clickstream.users_split_by_new_shard, sql.SPLIT_USERS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, data_dir, job, statement):
    assert_matches_sql(job(spark, data_dir), statement, data_dir)


def test_load_preserves_rows_and_writes_sorted_files(spark, data_dir, output):
    assert_matches_sql(
        clickstream.load_sharded_clickstream(spark, data_dir, output),
        sql.SHARD_TOTALS,
        data_dir,
    )
    store = Store(spark, output)
    assert_rows_equal(
        [row.values() for row in stored_rows(store, "events")],
        [row.values() for row in read_rows(data_dir, "clickstream")],
    )
    assert_files_sorted(
        store, "events", lambda row: (row["user_id"], row["event_time"])
    )
    [report_file] = list_data_files(store, "shard_report", "csv")
    assert [line.split("\t")[0] for line in report_file.read_text().splitlines()] == [
        "shard",
        "0",
        "1",
        "2",
    ]


def test_bucketed_join_avoids_shuffle(spark, data_dir, as_if_large):
    activity_df = clickstream.colocated_user_activity(spark, data_dir)
    assert "Exchange" not in get_query_plan(activity_df)
    assert_matches_sql(activity_df, sql.USER_ACTIVITY, data_dir)


def test_empty_shards_are_reported(spark, empty_dir):
    assert sorted(
        collect_rows(clickstream.load_sharded_clickstream(spark, empty_dir))
    ) == [(n, 0, 0, None, None) for n in range(3)]


def test_user_dictionary_load_is_idempotent(spark, data_dir, output):
    clickstream.load_user_dictionary(spark, data_dir, output)
    assert_matches_sql(
        clickstream.load_user_dictionary(spark, data_dir, output),
        sql.USERS_PER_SHARD,
        data_dir,
    )
    assert_files_sorted(Store(spark, output), "users", lambda row: row["user_id"])


def test_resharding_reconciles_row_counts_and_is_idempotent(spark, data_dir, output):
    assert_matches_sql(
        clickstream.reshard_clickstream(spark, data_dir, output),
        sql.RESHARD_RECONCILIATION,
        data_dir,
    )
    resharded_store = Store(spark, output)
    with Release(spark, output) as release:
        resharding.reshard(release, 3)
    assert Store(spark, output).number == resharded_store.number


def test_resharding_is_atomic_across_events_and_users(
    spark, data_dir, output, monkeypatch
):
    assert_matches_sql(
        clickstream.vip_events_per_shard(spark, data_dir, output),
        sql.VIP_ACTIVITY_PER_SHARD,
        data_dir,
    )

    def reload_with_missing_user(release, table, df, num_shards):
        reload_sharded(
            release,
            table,
            df.filter("user_id != -1") if table == "users" else df,
            num_shards,
        )

    with monkeypatch.context() as patch, pytest.raises(IntegrityError), Release(
        spark, output
    ) as release:
        patch.setattr(resharding, "reload_sharded", reload_with_missing_user)
        resharding.reshard(release, 3)
    assert Store(spark, output).notes == {"events_shards": 2, "users_shards": 2}

    with Release(spark, output) as release:
        resharding.reshard(release, 3)
    for table in ("events", "users"):
        df = release.read(table)
        assert df.filter(df.shard != shard_of(3, "user_id")).isEmpty()


def test_sessions_handle_timestamp_ties_and_any_funnel_order(
    spark, data_dir, tmp_path, output, as_if_large
):
    events, rng = read_rows(data_dir, "clickstream"), random.Random(1)
    events += [
        {
            **events[0],
            "session_id": f"made-up {rng.randrange(150)}",
            "event_time": events[0]["event_time"] + timedelta(seconds=rng.randrange(3)),
            "event_type": rng.choice(["product_view", "add_to_cart", "checkout"]),
            "page_url": rng.choice(["", "/a", "/B"]),
        }
        for _ in range(600)
    ]
    input_dir = write_tables(tmp_path, clickstream=events)
    assert_matches_sql(
        clickstream.build_user_sessions(spark, input_dir, output),
        sql.SESSIONS,
        input_dir,
    )
    assert_matches_sql(
        clickstream.build_user_sessions(spark, "nowhere", output, store=output),
        sql.SESSIONS,
        input_dir,
    )
    assert {
        row["funnel_stage"] for row in stored_rows(Store(spark, output), "sessions")
    } == {0, 1, 2, 3}
