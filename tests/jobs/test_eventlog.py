from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from tests.support.compare import assert_matches_sql, collect_rows
from tests.support.tables import (
    assert_files_sorted,
    list_data_files,
    read_rows,
    stored_rows,
    write_tables,
)
from tillstone.plans import eventlog
from tillstone.plans.eventlog import replicas, sql
from tillstone.sources.store import Store


def read_replica_events(data_dir: str, replica: str) -> list[dict]:
    return [
        row
        for row in read_rows(data_dir, "replica_events")
        if row["replica_name"] == replica
    ]


def test_batch_running_totals_and_checksums_match_summary(spark, data_dir, output):
    report = sorted(collect_rows(eventlog.load_event_batches(spark, data_dir, output)))
    batch_times = defaultdict(list)
    for event in read_replica_events(data_dir, "r1"):
        batch_times[
            (
                event["payload"][6:].split(";")[0]
                if event["payload"].startswith("batch=")
                else "unknown"
            )
        ].append(event["event_time"])
    batch_names = sorted(batch_times)
    running_totals = list(accumulate(len(batch_times[name]) for name in batch_names))
    assert [row[:5] for row in report] == [
        (
            name,
            len(batch_times[name]),
            min(batch_times[name]),
            max(batch_times[name]),
            total,
        )
        for name, total in zip(batch_names, running_totals)
    ]
    store = Store(spark, output)
    assert_files_sorted(
        store, "events", lambda row: (row["event_type"], row["event_time"])
    )
    [summary_file] = list_data_files(store, "log_summary", "csv")
    count, _, _, checksum = summary_file.read_text().splitlines()[1].split("\t")
    assert (int(count), int(checksum)) == (
        running_totals[-1],
        sum(int(row[5]) for row in report) % 2**64,
    )


def test_comparison_detects_modified_values_duplicates_and_empty_replicas(
    spark, data_dir, tmp_path
):
    source_events = read_replica_events(data_dir, "r1")
    events_by_replica = {
        "r1": source_events,
        "r2": source_events[::-1],
        "edited": [
            {**source_events[0], "event_type": source_events[0]["event_type"] + " "},
            *source_events[1:],
        ],
        "doubled": [*source_events, source_events[0], source_events[0]],
    }
    input_dir = write_tables(
        tmp_path,
        replica_events=[
            {**row, "replica_name": name}
            for name, rows in events_by_replica.items()
            for row in rows
        ],
    )
    report = {
        row[0]: row[1:]
        for row in collect_rows(eventlog.compare_replicas(spark, input_dir))
    }
    event_times = [row["event_time"] for row in source_events]
    assert (
        report["r1"]
        == report["r2"]
        == (
            len(source_events),
            min(event_times),
            max(event_times),
            report["r1"][3],
            True,
        )
    )
    assert report["r3"] == (0, None, None, 0, False)
    for name in ("edited", "doubled"):
        assert report[name][3] != report["r1"][3] and report[name][4] is False


def test_backlog_per_batch(spark, data_dir):
    backlog_df = eventlog.replica_backlog(spark, data_dir)
    assert_matches_sql(backlog_df, sql.BATCH_BACKLOG, data_dir)
    assert {
        ("r3", "", 1, 0, 1, 0, "missing"),
        ("r3", "x", 2, 1, 1, 0, "behind"),
        ("r3", "y", 1, 1, 1, 1, "diverged"),
        ("r3", "stray", 0, 1, 0, 1, "diverged"),
    } <= set(collect_rows(backlog_df))


def test_sync_recovers_from_interruption_and_is_idempotent(
    spark, data_dir, output, monkeypatch
):
    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(replicas, "confirm_same_copies", raise_interrupted)
        eventlog.sync_replicas(spark, data_dir, output)
    assert len(stored_rows(Store(spark, output), "events_of_r3")) == len(
        read_replica_events(data_dir, "r3")
    )

    assert_matches_sql(
        eventlog.sync_replicas(spark, data_dir, output), sql.REPAIRS, data_dir
    )
    store = Store(spark, output)
    source_counts = Counter(
        tuple(row.values())[1:] for row in read_replica_events(data_dir, "r1")
    )
    assert len(store.names()) == 4
    for table in store.names():
        assert (
            Counter(tuple(row.values()) for row in stored_rows(store, table))
            == source_counts
        )

    assert eventlog.sync_replicas(spark, data_dir, output).isEmpty()
    assert Store(spark, output).number == store.number


def test_backlog_and_sync_handle_over_1000_replicas(spark, data_dir, tmp_path, output):
    first_event = read_replica_events(data_dir, "r1")[0]
    source_events = [first_event, {**first_event, "payload": "batch=second"}]
    replica_names = ["", "a/b=c %41+*", "копия", *(f"copy {i}" for i in range(998))]
    replica_states = [
        source_events,
        source_events,
        source_events[:1],
        [*source_events, first_event],
    ]
    events = source_events + [
        {**row, "replica_name": name}
        for i, name in enumerate(replica_names)
        for row in replica_states[i % 50 % 4]
    ]
    input_dir = write_tables(tmp_path, replica_events=events)
    assert_matches_sql(
        eventlog.replica_backlog(spark, input_dir), sql.BATCH_BACKLOG, input_dir
    )
    assert_matches_sql(
        eventlog.sync_replicas(spark, input_dir, output), sql.REPAIRS, input_dir
    )
    store = Store(spark, output)
    assert store.names() == sorted(
        f"events_of_{name}" for name in [*replica_names, "r1", "r2", "r3"]
    )
    assert [store.read(f"events_of_{name}").count() for name in replica_names[:4]] == [
        2
    ] * 4


def test_duplicate_events_are_distributed_evenly(spark, data_dir, tmp_path):
    input_dir = write_tables(
        tmp_path,
        replica_events=read_replica_events(data_dir, "r1")[:1] * 900
        + read_replica_events(data_dir, "r2"),
    )
    assert sorted(collect_rows(eventlog.spread_events_evenly(spark, input_dir))) == [
        (1, 300, 900),
        (2, 300, 900),
        (3, 300, 900),
    ]
