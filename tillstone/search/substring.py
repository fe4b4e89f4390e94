"""Case-insensitive substring and wildcard search, using a full scan or a stored trigram index."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.functions.sqltext import identifier, literal
from tillstone.functions.text import trigrams
from tillstone.runtime.constants import evaluate_constant
from tillstone.search.buckets import bucket_layout, lookup_ids_matching_all
from tillstone.sources.keyed import bucket_count
from tillstone.sources.store import Release, Store


def contains_text(column: str, text: str) -> Column:
    """Check whether a column contains the literal text, after Unicode lowercasing of both."""
    return F.lower(column).contains(F.lower(F.lit(text)))


def contains_ascii_text(column: str, text: str) -> Column:
    """Check whether a column contains the literal text, ignoring case for ASCII letters only."""
    return F.col(column).rlike("(?i)\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E")


def matches_pattern(column: str, pattern: str) -> Column:
    """Check whether a column matches a case-insensitive LIKE pattern (% for any text, _ for one character)."""
    return F.col(column).ilike(pattern)


@dataclass(frozen=True)
class TrigramIndex:
    """An inverted index in table `name` that maps each trigram of `column` to the `key`s of rows containing it."""

    name: str
    key: str
    column: str

    def build(self, release: Release, df: DataFrame) -> None:
        """Index all rows, replacing any existing index."""
        trigram_col = F.explode(F.expr(trigrams(f"lower({identifier(self.column)})")))
        num_buckets = release.notes[f"{self.name}_buckets"] = bucket_count(df)
        postings_df = df.select(
            trigram_col.alias("trigram"), F.col(self.key).alias("id")
        )
        release.replace(self.name, postings_df, bucket_layout("trigram", num_buckets))

    def search(self, store: Store, df: DataFrame, text: str) -> DataFrame:
        """Return the rows that contain the text, by looking up candidates in the index and verifying each.

        Text shorter than three characters has no trigrams, so the search falls back to a full scan.
        """
        query_trigrams = evaluate_constant(
            store.spark, trigrams(f"lower({literal(text)})")
        )
        if query_trigrams:
            candidates_df = lookup_ids_matching_all(
                store.read(self.name),
                "trigram",
                query_trigrams,
                store.notes[f"{self.name}_buckets"],
            )
            df = df.join(candidates_df.toDF(self.key), self.key, "left_semi").select(
                df.columns
            )
        return df.filter(contains_text(self.column, text))
