"""Containment search on the top-level members of JSON objects, by scan or through a stored index.

An object contains a fragment if it has each of the fragment's keys with an equal value of the same
JSON type. Text that is not a valid JSON object never matches. A fragment is a mapping or JSON text.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.functions.sqltext import literal
from tillstone.operators.json_values import (
    canonical_json,
    json_members,
    with_json_members,
)
from tillstone.runtime.constants import evaluate_constant
from tillstone.runtime.sizing import repartition_for_parallelism
from tillstone.search.buckets import bucket_layout, lookup_ids_matching_all
from tillstone.sources.keyed import bucket_count
from tillstone.sources.store import Release, Store


def filter_json_contains(
    df: DataFrame, column: str, fragment: Mapping | str
) -> DataFrame:
    """Return the rows whose JSON text in `column` contains the fragment."""
    conditions = ["_members IS NOT NULL"]
    for key, value in _canonical_members(df.sparkSession, fragment).items():
        conditions.append(
            f"{canonical_json(f'_members[{literal(key)}]')} = {literal(value)}"
        )
        # Strings appear verbatim in JSON without escapes, so a substring check can drop rows before parsing.
        has_substring = F.col(column).contains(
            json.loads(value) if value.startswith('"') else key
        )
        df = df.filter(has_substring | F.col(column).contains("\\"))
    return (
        with_json_members(df, column, "_members")
        .filter(" AND ".join(conditions))
        .drop("_members")
    )


@dataclass(frozen=True)
class AttributeIndex:
    """An inverted index, stored in table `name`, from each member of the JSON `column` to its rows' `key`s."""

    name: str
    key: str
    column: str

    def build(self, release: Release, df: DataFrame) -> None:
        """Index all rows, replacing any existing index."""
        parsed = with_json_members(
            repartition_for_parallelism(df.select(self.key, self.column), self.key),
            self.column,
            "_members",
        )
        members = parsed.select(F.col(self.key).alias("id"), F.explode("_members"))
        entries = members.selectExpr(
            f"length(key) || ':' || key || {canonical_json('value')} AS member", "id"
        )
        num_buckets = release.notes[f"{self.name}_buckets"] = bucket_count(df)
        release.replace(self.name, entries, bucket_layout("member", num_buckets))

    def search(self, store: Store, df: DataFrame, fragment: Mapping | str) -> DataFrame:
        """Return the rows that contain the fragment, using the index to avoid parsing their JSON."""
        members = [
            f"{len(key)}:{key}{value}"
            for key, value in _canonical_members(store.spark, fragment).items()
        ]
        if not members:
            return filter_json_contains(df, self.column, fragment)
        matching_ids = lookup_ids_matching_all(
            store.read(self.name),
            "member",
            members,
            store.notes[f"{self.name}_buckets"],
        )
        return df.join(matching_ids.toDF(self.key), self.key, "left_semi").select(
            df.columns
        )


def _canonical_members(spark: SparkSession, fragment: Mapping | str) -> dict[str, str]:
    text = fragment if isinstance(fragment, str) else json.dumps(fragment)
    canonical_sql = f"transform_values({json_members(literal(text))}, (key, value) -> {canonical_json('value')})"
    if (members := evaluate_constant(spark, canonical_sql)) is None:
        raise ValueError(f"a fragment must be a JSON object, not {text!r}")
    return members
