"""Session aggregation: summarize clickstream events into one row per user and session ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.operators.joins import lookup_join
from tillstone.plans.clickstream.shards import reload_sharded
from tillstone.plans.defaults import SHARDS
from tillstone.runtime.scratch import materialize, scratch_scope
from tillstone.sources.layout import Layout
from tillstone.sources.store import Release, Store
from tillstone.sources.tables import read_table

_SESSION_KEY = ["user_id", "session_id"]


def build_user_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    shards: int = SHARDS,
    store: str | None = None,
) -> DataFrame:
    """Write the `sessions` table with each session's time range, entry and exit pages, and funnel stage.

    Reads sharded events from `store`. If no store is given, the events are first loaded into the output directory.
    """
    with scratch_scope(spark), Release(spark, output) as release:
        if store is None:
            reload_sharded(
                release, "events", read_table(spark, data_dir, "clickstream"), shards
            )
        events = (Store(spark, store) if store else release).read("events")
        release.replace(
            "sessions",
            aggregate_sessions(events),
            Layout(sort_by=("user_id", "started_at")),
        )
    return release.read("sessions")


def aggregate_sessions(events: DataFrame) -> DataFrame:
    """Return one row per session, with `funnel_stage` counting the view, cart and checkout steps completed in order.

    Avoids collecting or sorting each session's events: the stage depends only on the first view, the
    first add-to-cart at or after it, and the last checkout, all of which can be computed with aggregates.
    """
    events = events.filter("session_id != ''")
    time_desc_key = "TIMESTAMP_NTZ'1970-01-01' - event_time"
    sessions = events.groupBy(_SESSION_KEY).agg(
        F.expr("min(event_time) AS started_at"),
        F.expr("max(event_time) AS ended_at"),
        F.expr("count(*) AS event_count"),
        F.expr("sum(duration_ms) AS duration_total"),
        F.expr("min(struct(event_time, page_url)).page_url AS entry_page"),
        F.expr(f"min(struct({time_desc_key}, page_url)).page_url AS exit_page"),
        F.expr(
            "min(event_time) FILTER (WHERE event_type = 'product_view') AS first_view"
        ),
        F.expr(
            "max(event_time) FILTER (WHERE event_type = 'checkout') AS last_checkout"
        ),
    )
    sessions = materialize(sessions)
    cart_events = events.filter("event_type = 'add_to_cart'").select(
        *_SESSION_KEY, "event_time"
    )
    carts_after_view = lookup_join(
        cart_events, sessions.select(*_SESSION_KEY, "first_view"), _SESSION_KEY
    ).filter("event_time >= first_view")
    first_carts = carts_after_view.groupBy(_SESSION_KEY).agg(
        F.expr("min(event_time) AS first_cart")
    )
    return sessions.join(first_carts, _SESSION_KEY, "left").selectExpr(
        "* EXCEPT (first_view, first_cart, last_checkout)",
        """CASE WHEN first_cart <= last_checkout THEN 3 WHEN first_cart IS NOT NULL THEN 2
                WHEN first_view IS NOT NULL THEN 1 ELSE 0 END AS funnel_stage""",
    )
