"""Compare event log replicas with the source, locate differences and repair them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstone.operators.joins import many_to_many_join, lookup_join
from tillstone.operators.reconcile import (
    confirm_same_copies,
    find_mismatched_groups,
    find_mismatched_rows,
)
from tillstone.operators.relational import repeat_rows
from tillstone.plans.eventlog.log import (
    BATCH_NAME,
    EVENT_COLUMNS,
    EVENT_MONTH,
    LOG_LAYOUT,
    SOURCE_REPLICA,
    summary_aggregates,
)
from tillstone.runtime.constants import values_table
from tillstone.runtime.scratch import materialize
from tillstone.sources.delimited import publish_summary
from tillstone.sources.store import Release
from tillstone.sources.tables import read_table

# These replicas are always reported, even if they have no rows.
EXPECTED_REPLICAS = ("r2", "r3")

_TABLE_GROUP = "replicas"
_TABLE_PREFIX = "events_of_"


def compare_replicas(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    source: str = SOURCE_REPLICA,
    copies: Sequence[str] = EXPECTED_REPLICAS,
) -> DataFrame:
    """Fingerprint every replica in a single pass and report whether each matches the source."""
    summaries = (
        read_table(spark, data_dir, "replica_events")
        .groupBy("replica_name")
        .agg(*summary_aggregates())
    )
    expected = values_table(
        spark, [(name,) for name in {source, *copies}], "replica_name string"
    )
    replicas = summaries.join(expected, "replica_name", "full").fillna(0)
    fingerprint = F.struct("row_count", "checksum", "first_time", "last_time")
    source_fingerprint = F.max(
        F.when(F.col("replica_name") == source, fingerprint)
    ).over(Window.partitionBy())
    comparison = replicas.select(
        "replica_name",
        "row_count",
        "first_time",
        "last_time",
        "checksum",
        (fingerprint == source_fingerprint).alias("matches_source"),
    )
    with Release(spark, output) as release:
        report = publish_summary(release, "replica_comparison", comparison)
    return report


def replica_backlog(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str = SOURCE_REPLICA,
    copies: Sequence[str] = EXPECTED_REPLICAS,
) -> DataFrame:
    """Report the load batches that are missing, behind or diverged in each replica."""
    events = read_table(spark, data_dir, "replica_events")
    mismatched_batches, row_diffs = _diff_replicas(
        events, source, _replica_names(events, source, copies)
    )
    diff_counts = row_diffs.groupBy(
        "replica_name", F.expr(f"{BATCH_NAME} AS batch_name")
    ).agg(
        F.expr("sum(greatest(source_rows - copy_rows, 0)) AS missing_rows"),
        F.expr("sum(greatest(copy_rows - source_rows, 0)) AS extra_rows"),
    )
    state_expr = "CASE WHEN copy_rows = 0 THEN 'missing' WHEN extra_rows = 0 THEN 'behind' ELSE 'diverged' END"
    return mismatched_batches.join(
        diff_counts, ["replica_name", "batch_name"]
    ).selectExpr("*", f"{state_expr} AS batch_state")


def sync_replicas(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    source: str = SOURCE_REPLICA,
    copies: Sequence[str] = EXPECTED_REPLICAS,
) -> DataFrame:
    """Synchronize the stored replicas with the source and return the repairs applied.

    Each replica is stored as the table `events_of_<name>`. Only replicas missing from the output directory
    are initialized from the input, so the job is idempotent: a rerun finds them already repaired.
    """
    events = read_table(spark, data_dir, "replica_events")
    with Release(spark, output) as bootstrap_release:
        existing_names = _stored_replica_names(bootstrap_release)
        if new_names := sorted(
            {source, *_replica_names(events, source, copies)} - set(existing_names)
        ):
            _append_to_replicas(
                bootstrap_release,
                new_names,
                events.filter(~F.col("replica_name").isin(existing_names)),
            )
    with Release(spark, bootstrap_release.path) as release:
        repairs = repair_replicas(release, source)
    return repairs


def repair_replicas(release: Release, source: str) -> DataFrame:
    """Repair every stored replica to match the source. Returns the events to `add` or `remove`, with counts.

    Missing events are appended. A month partition with extra events is reloaded in full from the source,
    since its files must be rewritten anyway and a plain copy avoids a shuffle.
    """
    names = _stored_replica_names(release)
    events = _read_stored_events(release)
    _, row_diffs = _diff_replicas(
        events, source, [name for name in names if name != source]
    )
    repairs = materialize(
        row_diffs.selectExpr(
            "replica_name",
            *EVENT_COLUMNS,
            "if(copy_rows < source_rows, 'add', 'remove') AS repair",
            "abs(source_rows - copy_rows) AS copies",
        )
    )
    if not repairs.isEmpty():
        _apply_repairs(release, events.filter(F.col("replica_name") == source), repairs)
    confirm_same_copies(
        _read_stored_events(release), "replica_name", names, EVENT_COLUMNS
    )
    return repairs


def _apply_repairs(release: Release, source: DataFrame, repairs: DataFrame) -> None:
    """Apply the repairs to all replicas in a single write."""
    partition_cols = ["replica_name", "event_month"]
    repairs = repairs.withColumn("event_month", F.expr(EVENT_MONTH))
    partitions_to_reload = materialize(
        repairs.filter("repair = 'remove'").select(partition_cols).distinct()
    )
    reloaded_events = many_to_many_join(
        source.drop("replica_name"), partitions_to_reload, "event_month"
    ).drop("event_month")
    missing_events = lookup_join(
        repairs, partitions_to_reload, partition_cols, "left_anti"
    ).select("replica_name", *EVENT_COLUMNS, "copies")
    for name, months in (
        partitions_to_reload.groupBy("replica_name")
        .agg(F.expr("collect_set(string(event_month))"))
        .collect()
    ):
        release.drop_partitions(
            _TABLE_PREFIX + name, "event_month", months.__contains__
        )
    _append_to_replicas(
        release,
        _stored_replica_names(release),
        reloaded_events.unionByName(repeat_rows(missing_events, "copies")),
    )


def _append_to_replicas(
    release: Release, names: Sequence[str], events: DataFrame
) -> None:
    routed_events = events.selectExpr(
        f"'{_TABLE_PREFIX}' || replica_name AS table", *EVENT_COLUMNS
    )
    release.append_each(
        _TABLE_GROUP,
        [_TABLE_PREFIX + name for name in names],
        routed_events,
        LOG_LAYOUT,
    )


def _stored_replica_names(release: Release) -> list[str]:
    return [
        table.removeprefix(_TABLE_PREFIX)
        for table in release.names()
        if table.startswith(_TABLE_PREFIX)
    ]


def _read_stored_events(release: Release) -> DataFrame:
    """Read the events of all stored replicas in a single scan."""
    events = release.read(
        *(_TABLE_PREFIX + name for name in _stored_replica_names(release))
    )
    name_expr = f"substr(url_decode(table), {len(_TABLE_PREFIX) + 1})"
    return events.selectExpr(
        f"{name_expr} AS replica_name", *EVENT_COLUMNS, "event_month"
    )


def _replica_names(
    events: DataFrame, source: str, expected: Sequence[str]
) -> list[str]:
    name_rows = events.select("replica_name").distinct().collect()
    return sorted({*expected, *(name for (name,) in name_rows)} - {source})


def _diff_replicas(
    events: DataFrame, source: str, copies: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the batches and the distinct events that differ between each replica and the source.

    Batches are compared by fingerprint first, which avoids shuffling individual events. Row-level counts
    are then computed only for the mismatched (replica, batch) pairs.
    """
    events = events.selectExpr(
        "replica_name", *EVENT_COLUMNS, f"{BATCH_NAME} AS batch_name"
    )
    mismatched_batches = materialize(
        find_mismatched_groups(
            events, "replica_name", source, copies, "batch_name", EVENT_COLUMNS
        )
    )
    return mismatched_batches, find_mismatched_rows(
        events, "replica_name", source, mismatched_batches, "batch_name", EVENT_COLUMNS
    )
