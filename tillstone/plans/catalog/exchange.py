"""Catalogue import and export in external file formats, and JSON product attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.functions.sqltext import literal
from tillstone.functions.times import epoch_seconds, from_epoch_seconds
from tillstone.operators.constraints import Unique, enforce_constraints
from tillstone.operators.json_values import with_json_members
from tillstone.operators.profile import table_counts
from tillstone.operators.reconcile import verify_copies_match
from tillstone.runtime.sizing import repartition_for_parallelism
from tillstone.sources.bulk_json import read_bulk_json, write_bulk_json
from tillstone.sources.delimited import read_csv, write_csv
from tillstone.sources.schemas import SCHEMAS
from tillstone.sources.store import Release
from tillstone.sources.tables import read_as_stored, read_table

BULK_DOCUMENT_SCHEMA = """
    title string, description string, category string, brand string, price decimal(12,2), rating decimal(3,2),
    reviews_count int, in_stock boolean, tags string, created_at bigint"""

# Used for products whose tags contain no attributes.
DEFAULT_ATTRIBUTES = '{"warranty_months": 12}'


def bulk_load_catalog(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    batch_size: int = 2000,
) -> DataFrame:
    """Export the catalogue as bulk JSON lines and load those files into a new document table.

    Writes the `bulk_lines` files, the `documents` table and its `row_counts`.
    """
    products = repartition_for_parallelism(
        read_table(spark, data_dir, "products"), "id"
    )
    with Release(spark, output) as release:
        export_dir = release.export_folder("bulk_lines")
        write_bulk_json(
            _with_epoch_time(products),
            export_dir,
            "products",
            batch_size,
            embedded=["tags"],
        )
        documents = load_bulk_lines(release, export_dir)
    return documents


def load_bulk_lines(release: Release, path: str) -> DataFrame:
    """Recreate `documents` from bulk JSON lines. Fails on a malformed line or a duplicate id."""
    raw_df = read_bulk_json(
        release.spark, path, "products", BULK_DOCUMENT_SCHEMA, embedded=["tags"]
    )
    typed_df = raw_df.withColumn("created_at", from_epoch_seconds(F.col("created_at")))
    release.create("documents", SCHEMAS["products"])
    release.append("documents", typed_df)
    tables = {"documents": release.read("documents")}
    release.replace("row_counts", table_counts(tables))
    enforce_constraints(tables, [Unique("documents", ("id",))])
    return tables["documents"]


def catalog_csv_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the catalogue as CSV files to `catalog_csv` and verify that they round-trip."""
    products = _with_epoch_time(read_table(spark, data_dir, "products"))
    with Release(spark, output) as release:
        export_dir = release.export_folder("catalog_csv")
        write_csv(products, export_dir)
        exported_df = read_csv(spark, export_dir, products.schema)
        verify_copies_match(
            products.columns, {"catalogue": products, "files": exported_df}
        )
    return exported_df


def add_product_attributes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write `products` with a non-null JSON `attributes` column added, unless the column already exists.

    Returns each product's attributes, their keys, and whether the default was used.
    """
    with Release(spark, output) as release:
        release.replace(
            "products", with_attributes(read_as_stored(spark, data_dir, "products"))
        )
    default_sql = literal(DEFAULT_ATTRIBUTES)
    return release.read("products").selectExpr(
        "id",
        "attributes",
        "sort_array(json_object_keys(attributes)) AS attribute_keys",
        f"attributes = {default_sql} AND tags IS DISTINCT FROM {default_sql} AS defaulted",
    )


def with_attributes(products: DataFrame) -> DataFrame:
    """Add `attributes` if missing, using `tags` when it is a non-empty JSON object and the default otherwise.

    The object is kept verbatim unless it has duplicate keys.
    """
    if "attributes" in products.columns:
        return products
    members_sql = "transform(map_entries(_members), member -> to_json(CAST(member.key AS variant)) || ':' || member.value)"
    deduplicated_tags = f"if(size(json_object_keys(tags)) = size(_members), tags, '{{' || array_join({members_sql}, ',') || '}}')"
    attributes = F.expr(
        f"if(size(_members) > 0, {deduplicated_tags}, {literal(DEFAULT_ATTRIBUTES)})"
    )
    return (
        with_json_members(products, "tags", "_members")
        .withColumn("attributes", attributes)
        .drop("_members")
    )


def _with_epoch_time(products: DataFrame) -> DataFrame:
    return products.withColumn("created_at", epoch_seconds(F.col("created_at")))
