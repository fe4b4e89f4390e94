"""Product name snapshots, denormalized onto order items so that reports can avoid a catalogue join."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.operators.changes import update_from
from tillstone.operators.joins import lookup_join
from tillstone.operators.json_values import json_string, with_json_members
from tillstone.operators.relational import add_column_if_absent
from tillstone.plans.shop.tables import read_current_table
from tillstone.runtime.scratch import materialize
from tillstone.search.substring import matches_pattern
from tillstone.sources.store import Release
from tillstone.sources.tables import read_as_stored, read_table

SNAPSHOT_COLUMN = "product_name_snapshot"


def backfill_name_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill each item's product name snapshot from the catalogue and flag the updated rows.

    Writes the updated `order_items`, and `items_without_name` for items whose snapshot is still null.
    """
    with Release(spark, output) as release:
        is_stored = "order_items" in release
        items = (
            release.read("order_items")
            if is_stored
            else read_as_stored(spark, data_dir, "order_items")
        )
        backfilled = write_snapshots(
            release, items, read_current_table(release, data_dir, "products")
        )
    return backfilled.selectExpr(
        "order_id",
        "product_id",
        "quantity",
        "price_at_order",
        SNAPSHOT_COLUMN,
        "changed AS updated",
    )


def write_snapshots(
    release: Release, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Write the backfilled items, adding the snapshot column if missing. Return them with a `changed` flag."""
    items = add_column_if_absent(items, SNAPSHOT_COLUMN, F.lit(None).cast("string"))
    backfilled = update_from(
        items,
        products.selectExpr("id AS product_id", f"title AS {SNAPSHOT_COLUMN}"),
        "product_id",
        SNAPSHOT_COLUMN,
    )
    release.replace(
        "order_items",
        backfilled.withColumn("quantity", F.expr("bigint(quantity)")).select(
            items.columns
        ),
    )
    release.replace(
        "items_without_name",
        release.read("order_items").filter(f"{SNAPSHOT_COLUMN} IS NULL"),
    )
    return backfilled


def propagate_product_renames(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Propagate the new titles of replaced products to the name snapshots of all their order items.

    Writes the updated `products` and `order_items`. Returns the items of the renamed products.
    """
    with Release(spark, output) as release:
        products, items = (
            read_current_table(release, data_dir, name)
            for name in ("products", "order_items")
        )
        renamed = materialize(
            find_renamed_products(
                products, read_table(spark, data_dir, "product_changes")
            )
        )
        release.replace(
            "products",
            update_from(products, renamed, "id", "title").select(products.columns),
        )
        updated_items = update_from(
            items,
            renamed.toDF("product_id", SNAPSHOT_COLUMN),
            "product_id",
            SNAPSHOT_COLUMN,
        )
        release.replace("order_items", updated_items.select(items.columns))
    return lookup_join(
        items, renamed.toDF("product_id", "new_snapshot"), "product_id"
    ).selectExpr(
        "order_id",
        "product_id",
        f"{SNAPSHOT_COLUMN} AS old_snapshot",
        "new_snapshot",
        "price_at_order",
    )


def find_renamed_products(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Return `id` and new `title` for products whose latest non-null replacement title differs from the current one."""
    deduplicated = (
        changes.filter("op = 'replace'")
        .select("change_id", "product_id", "doc")
        .distinct()
    )
    replacements = with_json_members(deduplicated, "doc", "members")
    with_titles = replacements.withColumn(
        "title", F.expr(json_string("members['title']"))
    )
    latest = (
        with_titles.filter("title IS NOT NULL")
        .groupBy("product_id")
        .agg(F.max_by("title", "change_id"))
    )
    joined = latest.toDF("id", "new_title").join(products, "id")
    return joined.filter("new_title IS DISTINCT FROM title").selectExpr(
        "id", "new_title AS title"
    )


def items_by_name_pattern(
    spark: SparkSession, data_dir: str, *, pattern: str = "%Mouse%"
) -> DataFrame:
    """Find order items whose product name snapshot matches a case-insensitive wildcard pattern."""
    items = read_table(spark, data_dir, "order_items").filter(
        matches_pattern(SNAPSHOT_COLUMN, pattern)
    )
    return items.selectExpr(
        "order_id",
        "product_id",
        SNAPSHOT_COLUMN,
        "int(quantity) AS quantity",
        "price_at_order",
    )
