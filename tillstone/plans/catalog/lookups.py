"""A catalogue table that supports lookups by id and incremental updates without a full rewrite."""

from pyspark.sql import DataFrame, SparkSession

from tillstone.plans.catalog.changes import changed_products, validate_changes
from tillstone.runtime.scratch import materialize
from tillstone.sources.keyed import KeySet
from tillstone.sources.revisions import RecordTable
from tillstone.sources.store import Release
from tillstone.sources.tables import read_tables

PRODUCTS_BY_ID = RecordTable("products_by_id", "id")


def lookup_products_by_id(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the catalogue keyed by id, and look up each id in the change feed before and after applying it."""
    products, changes = read_tables(spark, data_dir, "products", "product_changes")
    with Release(spark, output) as initial_release:
        PRODUCTS_BY_ID.rewrite(initial_release, products)
    with Release(spark, initial_release.path) as updated_release:
        apply_product_changes(updated_release, changes)

    lookup_keys = KeySet(changes.selectExpr("product_id AS id"))
    result_df = lookup_keys.table
    for suffix, store in {"before": initial_release, "after": updated_release}.items():
        aliased_columns = (
            f"{name} AS {name}_{suffix}" for name in ("title", "price", "rating")
        )
        matched_df = PRODUCTS_BY_ID.fetch(store, lookup_keys).selectExpr(
            "id", f"true AS found_{suffix}", *aliased_columns
        )
        result_df = result_df.join(matched_df, "id", "left")
    return result_df.fillna(False)


def apply_product_changes(release: Release, changes: DataFrame) -> None:
    """Apply changes, which must be newer than any already applied. Write malformed ones to `rejected_changes`."""
    valid_df, rejected_df = validate_changes(changes)
    release.replace("rejected_changes", rejected_df)
    existing_df = materialize(
        PRODUCTS_BY_ID.fetch(release, KeySet(valid_df.select("product_id")))
    )
    PRODUCTS_BY_ID.revise(
        release,
        existing_df,
        changed_products(existing_df, valid_df).select(existing_df.columns),
    )
