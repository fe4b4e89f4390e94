"""A search collection (documents and their index in one store) updated incrementally from the change feed."""

from pyspark.sql import DataFrame

from tillstone.plans.catalog.changes import changed_products, ingest_new_changes
from tillstone.runtime.scratch import materialize
from tillstone.search.index import DOCUMENTS, build_index, update_index
from tillstone.sources.keyed import KeyedTable, KeySet, bucket_count
from tillstone.sources.store import Release

CHANGE_HISTORY = KeyedTable("applied_changes", "product_id")


def init_collection(release: Release, products: DataFrame) -> None:
    """Write the initial documents and their index, and reset any existing change history."""
    for table in ("index_seen_changes", "index_rejected_changes"):
        release.drop(table)
    CHANGE_HISTORY.start(release, bucket_count(products))
    build_index(
        release,
        products.selectExpr(
            "*", "bigint(NULL) AS last_change_id", "bigint(NULL) AS written_by"
        ),
    )


def update_collection(release: Release, changes: DataFrame) -> None:
    """Apply a batch of changes to the documents and index. Malformed changes go to `index_rejected_changes`.

    A late-arriving change can invalidate the effect of a newer one, so each affected product is
    recomputed from its full change history. A document from the initial load remains a valid baseline
    even after updates, because those updates are replayed. Only the affected products' buckets are read.
    """
    new_changes = ingest_new_changes(release, changes, "index")
    affected_keys = KeySet(new_changes.select("product_id"))
    CHANGE_HISTORY.append(release, new_changes)
    before = materialize(DOCUMENTS.fetch(release, affected_keys))
    after = materialize(
        changed_products(
            before.filter("written_by IS NULL"),
            CHANGE_HISTORY.fetch(release, affected_keys),
        )
    )
    update_index(release, before, after)
