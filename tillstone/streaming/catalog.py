"""Streaming jobs over the catalogue's change feed, which may contain late or duplicate changes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstone.plans.catalog.changes import ingest_new_changes
from tillstone.plans.search.collection import init_collection, update_collection
from tillstone.plans.search.subscriptions import read_saved_searches
from tillstone.search.analysis import FIELDS, explode_postings_by_field
from tillstone.search.index import DOCUMENTS, SearchIndex
from tillstone.search.saved import Percolator
from tillstone.sources.store import Release
from tillstone.sources.tables import read_table
from tillstone.streaming.batches import BATCH_FILES, TableStream

_NOTIFICATION_SCHEMA = "change_id bigint, search_id bigint, product_id bigint, user_id bigint, channel string"


def stream_product_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    watch: str | None = None,
    batch_files: int = BATCH_FILES,
    every: str | None = None,
) -> DataFrame:
    """Match incoming product documents against saved searches, and append the matches to `notifications`."""
    job = TableStream(
        source="product_changes",
        target="notifications",
        create=lambda release: release.create("notifications", _NOTIFICATION_SCHEMA),
        step=partial(
            notify, percolator=Percolator(read_saved_searches(spark, data_dir))
        ),
    )
    return job.run(spark, data_dir, output, watch, batch_files, every).read(
        "notifications"
    )


def notify(release: Release, changes: DataFrame, percolator: Percolator) -> None:
    """Append notifications for the saved searches that match a batch's newly inserted or replaced documents."""
    documents_df = ingest_new_changes(release, changes, "alerts").filter(
        "op IN ('insert', 'replace')"
    )
    release.append(
        "notifications",
        percolator.match(
            documents_df.select("change_id", "product_id", *FIELDS), "change_id"
        ),
    )


def stream_index_updates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    watch: str | None = None,
    batch_files: int = BATCH_FILES,
    every: str | None = None,
) -> DataFrame:
    """Apply the change feed to the stored documents and their search index, and return the postings."""
    job = TableStream(
        source="product_changes",
        target=DOCUMENTS.name,
        create=lambda release: init_collection(
            release, read_table(spark, data_dir, "products")
        ),
        step=update_collection,
    )
    postings_df = SearchIndex(
        job.run(spark, data_dir, output, watch, batch_files, every)
    ).postings
    return explode_postings_by_field(postings_df).selectExpr(
        "term", "id AS product_id", "field", "tf", "positions"
    )
