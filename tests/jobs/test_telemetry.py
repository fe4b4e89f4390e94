import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.support.awkward_rows import NOW, sample
from tests.support.compare import assert_matches_sql, collect_rows
from tests.support.tables import (
    assert_files_sorted,
    list_data_files,
    read_rows,
    write_tables,
)
from tillstone.plans import telemetry
from tillstone.plans.telemetry import sql
from tillstone.sources.store import Store


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (telemetry.metric_summary_exact, sql.EXACT_SUMMARY),
        (telemetry.recent_metrics, sql.LAST_HOUR_SUMMARY),
        (telemetry.gauge_panel, sql.GAUGE_SUMS),
        (telemetry.counter_rate_panel, sql.COUNTER_RATES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_sql(spark, data_dir, job, statement):
    assert_matches_sql(job(spark, data_dir), statement, data_dir)


def test_approx_percentile_is_within_rank_error_bound(spark, samples):
    values_by_metric = defaultdict(list)
    for row in read_rows(samples / "sf0.1", "host_metrics"):
        if row["metric_value"] is not None and math.isfinite(row["metric_value"]):
            values_by_metric[row["metric_name"]].append(row["metric_value"])
    summary = collect_rows(telemetry.metric_summary(spark, str(samples / "sf0.1")))
    assert {row[0] for row in summary} == set(values_by_metric)
    for metric, count, mean, p99 in summary:
        sorted_values = sorted(values_by_metric[metric])
        assert (count, mean) == (
            len(sorted_values),
            pytest.approx(math.fsum(sorted_values) / count, abs=0.00501),
        )
        lower_bound = sorted_values[max(count * 989 // 1000, 1) - 1]
        upper_bound = sorted_values[math.ceil(count * 0.991) - 1]
        assert lower_bound - 0.00501 <= p99 <= upper_bound + 0.00501


def test_steady_counter_rate_is_constant_across_resets_and_time_buckets(
    spark, tmp_path
):
    readings = [
        sample("queries_total", second, 2.0 * (second % 1000) + 20)
        for second in range(0, 3000, 10)
    ]
    panel_df = telemetry.counter_rate_panel(
        spark, write_tables(tmp_path, host_metrics=readings)
    )
    rates = {
        (time - NOW) // timedelta(seconds=1): rate
        for _, time, rate, _ in collect_rows(panel_df)
    }
    assert sorted(rates) == list(range(10, 3040, 10))
    assert [rates[second] for second in range(50, 3000, 10)] == pytest.approx(
        [2.0] * 295
    )


def test_gauge_is_forward_filled_only_within_lookback(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        host_metrics=[
            sample("memory_bytes", 0, 1.0),
            sample("memory_bytes", 100.5, 2.0),
        ],
    )
    panel_df = telemetry.gauge_panel(
        spark, input_dir, step_seconds=20, lookback_seconds=50
    )
    values = {
        (time - NOW) // timedelta(seconds=1): value
        for _, _, time, value, _ in collect_rows(panel_df)
    }
    assert values == {0: 1, 20: 1, 40: 1, 120: 2, 140: 2}


def test_each_host_metric_pair_maps_to_one_of_two_balanced_shards(
    spark, data_dir, output, tmp_path
):
    rows = read_rows(data_dir, "host_metrics") + [
        sample("cpu_usage", 0, 1.0, host=f"node-{n}") for n in range(1000)
    ]
    report = telemetry.load_sharded_metrics(
        spark, write_tables(tmp_path, host_metrics=rows), output
    ).collect()
    assert sorted((row[:2], row.sample_count) for row in report) == sorted(
        Counter((row["host"], row["metric_name"]) for row in rows).items()
    )
    assert 0.4 < sum(row.shard == 1 for row in report) / len(report) < 0.6
    for shard in (1, 2):
        shard_size = sum(row.sample_count for row in report if row.shard == shard)
        assert {row[-2:] for row in report if row.shard == shard} == {
            (shard_size, round(shard_size / len(rows), 4))
        }
    assert_files_sorted(
        Store(spark, output),
        "metrics",
        lambda row: (row["host"], row["metric_name"], row["sampled_at"]),
    )


def test_host_report_is_sorted_and_preserves_edge_case_names(spark, data_dir, output):
    assert_matches_sql(
        telemetry.host_sample_report(spark, data_dir, output),
        sql.SAMPLES_PER_HOST,
        data_dir,
    )
    store = Store(spark, output)
    lines = [
        line
        for file in list_data_files(store, "host_samples", "csv")
        for line in file.read_text().splitlines()
    ]
    hosts = [
        line.split("\t")[0] for line in lines if line.startswith(("store-", "web-"))
    ]
    assert lines[0] == "host\tsample_count" and hosts == sorted(hosts)
    [total_file] = list_data_files(store, "total_samples", "csv")
    assert total_file.read_text().split() == [
        "row_count",
        str(len(read_rows(data_dir, "host_metrics"))),
    ]
