"""Load the append-only event log, in which each event's payload identifies its load batch."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.functions.hashing import checksum
from tillstone.operators.numbering import with_running_total
from tillstone.operators.reconcile import verify_copies_match, checksum_aggregates
from tillstone.operators.sharding import shard_round_robin, fill_missing_shards
from tillstone.sources.delimited import publish_summary
from tillstone.sources.layout import Layout
from tillstone.sources.store import Release
from tillstone.sources.tables import read_table

SOURCE_REPLICA = "r1"
EVENT_COLUMNS = ("event_time", "event_type", "user_id", "payload")
EVENT_SCHEMA = (
    "event_time timestamp_ntz, event_type string, user_id bigint, payload string"
)
EVENT_MONTH = "trunc(date(event_time), 'month')"
BATCH_NAME = "if(startswith(payload, 'batch='), substr(substring_index(payload, ';', 1), 7), 'unknown')"

LOG_LAYOUT = Layout(
    ("event_month",), ("event_type", "event_time"), {"event_month": EVENT_MONTH}
)
_SHARDED_LAYOUT = Layout(
    ("shard", "event_month"), LOG_LAYOUT.sort_by, LOG_LAYOUT.derived
)


def load_event_batches(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    source: str = SOURCE_REPLICA,
) -> DataFrame:
    """Load the source replica into an empty log and return per-batch statistics with a running total and checksum.

    Writes `events` and `log_summary`, which holds the same statistics for the entire log.
    """
    with Release(spark, output) as release:
        release.create("events", EVENT_SCHEMA, LOG_LAYOUT)
        release.append(
            "events", _read_replica_events(spark, data_dir, source), LOG_LAYOUT
        )
        batches = (
            release.read("events")
            .groupBy(F.expr(f"{BATCH_NAME} AS batch_name"))
            .agg(*summary_aggregates())
        )
        batches = with_running_total(batches, ["batch_name"], "row_count", "total_rows")
        log_summary = batches.agg(
            F.expr("coalesce(sum(row_count), 0) AS row_count"),
            F.expr("min(first_time) AS first_time"),
            F.expr("max(last_time) AS last_time"),
            checksum("checksum").alias("checksum"),
        )
        publish_summary(release, "log_summary", log_summary)
    return batches.select(
        "batch_name", "row_count", "first_time", "last_time", "total_rows", "checksum"
    )


def spread_events_evenly(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    source: str = SOURCE_REPLICA,
    shards: int = 3,
) -> DataFrame:
    """Distribute the source replica's events across shards round-robin to avoid skew from very active users."""
    events = _read_replica_events(spark, data_dir, source)
    with Release(spark, output) as release:
        release.replace("events", shard_round_robin(events, shards), _SHARDED_LAYOUT)
        sharded_events = release.read("events")
        total_rows = verify_copies_match(
            EVENT_COLUMNS, {"input": events, "shards": sharded_events}
        )
    shard_counts = sharded_events.groupBy("shard").agg(F.expr("count(*) AS row_count"))
    return fill_missing_shards(shard_counts, shards).selectExpr(
        "*", f"{total_rows}L AS total_rows"
    )


def summary_aggregates() -> list[Column]:
    """Return aggregate expressions for the row count, checksum and time range of a set of events."""
    return [
        *checksum_aggregates(EVENT_COLUMNS),
        F.expr("min(event_time) AS first_time"),
        F.expr("max(event_time) AS last_time"),
    ]


def _read_replica_events(spark: SparkSession, data_dir: str, replica: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "replica_events")
        .filter(F.col("replica_name") == replica)
        .drop("replica_name")
    )
