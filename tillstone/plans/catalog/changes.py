"""Validation of the catalogue's change feed and ordered merging of its changes.

Replaying changes sequentially would send all changes for a hot product to one task. The final state
depends on only a few of them: the last replace, the last delete, the first insert after those, and
the last update of each attribute. These are found with order-independent aggregations.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.functions.sqltext import let
from tillstone.functions.times import from_epoch_seconds
from tillstone.operators.constraints import first_failed_rule_sql
from tillstone.operators.joins import lookup_join
from tillstone.operators.json_values import (
    canonical_number,
    json_string,
    with_json_members,
)
from tillstone.operators.relational import top_k_per_key
from tillstone.runtime.scratch import materialize
from tillstone.sources.layout import Layout
from tillstone.sources.schemas import MONEY
from tillstone.sources.store import Release
from tillstone.sources.tables import read_table, read_tables

UPDATABLE_COLUMNS = ("price", "rating", "reviews_count", "in_stock")


def _parse_integer_sql(max_value: int) -> str:
    is_integer = f"NOT contains({canonical_number('value')}, 'e-')"
    checked_cast = (
        f"if(number BETWEEN 0 AND {max_value} AND {is_integer}, bigint(number), NULL)"
    )
    return let("number", "try_cast(value AS decimal(10,0))", checked_cast)


# SQL that parses each document column from the JSON text `value`, returning null if it is invalid.
_STRING_PARSER = json_string("value")
_COLUMN_PARSERS = {
    "title": _STRING_PARSER,
    "description": _STRING_PARSER,
    "category": _STRING_PARSER,
    "brand": _STRING_PARSER,
    "price": f"try_cast(value AS {MONEY})",
    "rating": "try_cast(value AS decimal(3,2))",
    "reviews_count": f"int({_parse_integer_sql(2**31 - 1)})",
    "in_stock": f"if(value IN ('true', 'false'), value = 'true', {_parse_integer_sql(1)} = 1)",
    "tags": "if(left(value, 1) IN ('{', '['), value, NULL)",
    "created_at": _parse_integer_sql(2**32 - 1),
}
DOCUMENT_COLUMNS = tuple(_COLUMN_PARSERS)


def product_change_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the catalogue's change feed and return the rejected changes.

    Writes them with their raw documents to `rejected_changes`, and the rest, typed, to `valid_changes`.
    """
    valid_df, rejected_df = validate_changes(
        read_table(spark, data_dir, "product_changes")
    )
    with Release(spark, output) as release:
        release.replace("valid_changes", valid_df)
        release.replace("rejected_changes", rejected_df)
    return release.read("rejected_changes").drop("doc")


def apply_product_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge inserts, replacements, attribute updates and deletes into the catalogue, in change order.

    Writes the updated `products`, each with the id of its last applied change, and `rejected_changes`.
    """
    products, changes = read_tables(spark, data_dir, "products", "product_changes")
    valid_df, rejected_df = validate_changes(changes)
    with Release(spark, output) as release:
        release.replace("rejected_changes", rejected_df)
        release.replace("products", apply_catalog_changes(products, valid_df))
    return release.read("products")


def validate_changes(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate changes and split them into valid (typed columns) and rejected (`doc` and `reason`)."""
    parsed = with_json_members(
        changes.select("change_id", "op", "product_id", "doc").distinct(),
        "doc",
        "members",
    )
    raw_values = {name: f"members['{name}']" for name in _COLUMN_PARSERS}
    typed = parsed.selectExpr(
        "*",
        *(
            f"{let('value', value, _COLUMN_PARSERS[name])} AS {name}"
            for name, value in raw_values.items()
        ),
    )
    parse_failures = (
        f"({name} IS NULL AND coalesce({value}, 'null') != 'null')"
        for name, value in raw_values.items()
    )
    reason = first_failed_rule_sql(
        {
            "bad_op": "(op IN ('insert', 'replace', 'update', 'delete')) IS NOT TRUE",
            "no_id": "product_id IS NULL",
            "bad_json": "op != 'delete' AND members IS NULL",
            "bad_value": f"op != 'delete' AND ({' OR '.join(parse_failures)})",
            "no_title": "op IN ('insert', 'replace') AND title IS NULL",
        }
    )
    flagged = typed.withColumn("reason", F.expr(reason)).withColumns(
        {
            "doc": F.expr("if(reason IS NULL, NULL, doc)"),
            "created_at": from_epoch_seconds(F.col("created_at")),
        }
    )
    validated = materialize(flagged.drop("members"))
    valid_df = validated.filter("reason IS NULL").drop("doc", "reason")
    return valid_df, validated.filter("reason IS NOT NULL").drop(*DOCUMENT_COLUMNS)


def ingest_new_changes(
    release: Release, changes: DataFrame, consumer: str
) -> DataFrame:
    """Return the valid changes in a batch that the consumer has not already processed.

    Appends all new ids to `<consumer>_seen_changes` and malformed changes to `<consumer>_rejected_changes`.
    """
    seen_table = f"{consumer}_seen_changes"
    if seen_table in release:
        # Ids increase over time, so filtering on the batch's id range lets the scan skip most stored ids.
        [(min_id, max_id)] = changes.selectExpr(
            "min(change_id)", "max(change_id)"
        ).collect()
        seen_ids = release.read(seen_table).filter(
            F.col("change_id").between(min_id, max_id)
        )
        changes = changes.distinct().join(seen_ids, "change_id", "left_anti")
    valid_df, rejected_df = validate_changes(changes)
    release.append(f"{consumer}_rejected_changes", rejected_df)
    release.append(
        seen_table,
        valid_df.select("change_id").union(rejected_df.select("change_id")),
        Layout(sort_by=("change_id",)),
    )
    return valid_df


def apply_catalog_changes(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply valid changes and add `last_change_id`. A small batch does not shuffle the catalogue."""
    changed_ids = changes.selectExpr("product_id AS id").distinct()
    changed_df = changed_products(
        products.join(changed_ids, "id", "left_semi"), changes
    ).drop("written_by")
    return products.join(changed_ids, "id", "left_anti").unionByName(
        changed_df, allowMissingColumns=True
    )


def changed_products(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the final state of each product referenced by `changes` that exists after applying them.

    `written_by` is the id of the insert or replace that supplied the document, or null if it came from `products`.
    """
    latest_changes = _latest_changes(changes)
    new_documents = _latest_documents(changes, latest_changes).selectExpr(
        "product_id", "change_id", f"struct({', '.join(DOCUMENT_COLUMNS)}) AS written"
    )
    stored_documents = products.selectExpr(
        "id AS product_id", f"struct({', '.join(DOCUMENT_COLUMNS)}) AS stored"
    )
    use_stored = "stored IS NOT NULL AND replaced_at IS NULL AND deleted_at IS NULL"
    base_df = (
        latest_changes.join(new_documents, "product_id", "left")
        .join(stored_documents, "product_id", "left")
        .selectExpr(
            "*",
            f"if({use_stored}, stored, written) AS base",
            f"if({use_stored}, NULL, change_id) AS written_by",
        )
    )

    def merged_column_sql(name: str) -> str:
        is_updated = (
            f"{name}_at > written_by OR (written_by IS NULL AND {name}_at IS NOT NULL)"
        )
        return (
            f"if({is_updated}, new_{name}, base.{name}) AS {name}"
            if name in UPDATABLE_COLUMNS
            else f"base.{name}"
        )

    return base_df.filter("base IS NOT NULL").selectExpr(
        "product_id AS id",
        *map(merged_column_sql, DOCUMENT_COLUMNS),
        "greatest(written_by, updated_at) AS last_change_id",
        "written_by",
    )


def _latest_changes(changes: DataFrame) -> DataFrame:
    """Return each product's latest replace, delete and update ids, and the latest update of each attribute."""
    agg_exprs = [
        f"max(change_id) FILTER (WHERE op = '{op}') AS {op}d_at"
        for op in ("replace", "delete", "update")
    ]
    for name in UPDATABLE_COLUMNS:
        update_filter = f"FILTER (WHERE op = 'update' AND {name} IS NOT NULL)"
        agg_exprs += [
            f"max(change_id) {update_filter} AS {name}_at",
            f"max_by({name}, change_id) {update_filter} AS new_{name}",
        ]
    return changes.groupBy("product_id").agg(*map(F.expr, agg_exprs))


def _latest_documents(changes: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Return each product's last replace if no delete follows, otherwise its first insert after all deletes."""
    documents = changes.filter("op IN ('insert', 'replace')")
    is_candidate = """
        (deleted_at IS NULL OR change_id > deleted_at)
        AND (change_id = replaced_at OR replaced_at IS NULL OR replaced_at < deleted_at)"""
    candidates = lookup_join(
        documents,
        latest_changes.select("product_id", "replaced_at", "deleted_at"),
        "product_id",
    ).filter(is_candidate)
    return top_k_per_key(candidates, ["product_id"], 1, "change_id")
