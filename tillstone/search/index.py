"""The stored full-text index: documents, positional postings and term statistics.

A forward index stores each document's terms by id, so removing it from the statistics reads no postings.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.functions.sqltext import literal
from tillstone.operators.reconcile import verify_copies_match
from tillstone.operators.rollup import Rollup
from tillstone.runtime.scratch import materialize
from tillstone.runtime.sizing import task_count
from tillstone.search import analysis
from tillstone.search.analysis import FIELDS
from tillstone.search.buckets import bucket_layout, lookup_entries
from tillstone.sources.keyed import KeySet, bucket_count
from tillstone.sources.layout import Layout
from tillstone.sources.revisions import RecordTable, RevisedTable
from tillstone.sources.store import Release, Store

DOCUMENTS = RecordTable("live_documents", "id")
_DOCUMENT_TERMS = RecordTable("document_terms", "id")
_TERMS = Rollup(("term",), {"docs": "bigint", "hits": "bigint"})
_TERMS_LAYOUT = Layout(sort_by=("term",))


class SearchIndex:
    """Reader for the full-text index in a store."""

    def __init__(self, store: Store):
        self._store = store
        self._buckets: int = store.notes["term_buckets"]
        self.document_count: int = store.notes["indexed_documents"]

    @cached_property
    def documents(self) -> DataFrame:
        """The indexed documents, with all their columns."""
        return DOCUMENTS.read(self._store)

    @cached_property
    def postings(self) -> DataFrame:
        """One row per `term` and `id`, with the term's positions in one column per field."""
        return _postings_table(self._buckets).read(self._store)

    @cached_property
    def terms(self) -> DataFrame:
        """One row per `term`, with its document frequency (`docs`) and occurrence count (`hits`)."""
        return _TERMS.add_up(self._store.read("terms")).filter("docs > 0")

    def postings_of(self, terms: KeySet) -> DataFrame:
        """Return the postings for any number of terms, reading only their partitions."""
        return terms.among(
            self.postings.filter(
                F.col("bucket").isin(terms.buckets(self._buckets))
            ).drop("bucket")
        )

    def focused_on(self, terms: Sequence[str]) -> "SearchIndex":
        return self

    def term_statistics(self, terms: Sequence[str]) -> DataFrame:
        # A term has at most one row from the build and one from each subsequent update.
        term_stats = self._store.read("terms").filter(F.col("term").isin(list(terms)))
        return term_stats.selectExpr("*", f"{self.document_count}L AS documents")

    def find(self, terms: Sequence[str], documents: DataFrame) -> DataFrame:
        # Postings are small but expensive to score, so Spark should not coalesce them into a few partitions.
        num_partitions = task_count(
            self.postings, share=min(len(terms) / self._buckets, 1)
        )
        entries = lookup_entries(
            self.postings, "term", terms, self._buckets
        ).repartition(num_partitions, "id")
        positions_by_term = F.expr(
            f"map_from_entries(collect_list(struct(term, struct({', '.join(FIELDS)})))) AS held"
        )
        matches = (
            entries.groupBy("id")
            .agg(positions_by_term)
            .filter(f"size(held) = {len(set(terms))}")
        )
        hits = ", ".join(f"held[{literal(term)}]" for term in terms)
        return matches.selectExpr("id", f"array({hits}) AS hits")

    def describe(self, matches: DataFrame, documents: DataFrame) -> DataFrame:
        return documents.join(matches, "id")

    def describe_page(self, page: DataFrame) -> DataFrame:
        page = page.sparkSession.createDataFrame(page.toArrow())
        return DOCUMENTS.fetch(self._store, KeySet(page.select("id"))).join(
            F.broadcast(page), "id"
        )


def build_index(release: Release, documents: DataFrame) -> None:
    """Store and index all documents, replacing any existing index in the store."""
    DOCUMENTS.rewrite(release, documents)
    _write_full_index(release, analysis.postings(documents), bucket_count(documents))
    release.notes["indexed_documents"] = documents.count()


def update_index(release: Release, before: DataFrame, after: DataFrame) -> None:
    """Incrementally update the index from the `before` and `after` versions of a subset of its documents.

    A document only in `before` is a delete, and one only in `after` is an insert. Only new or changed
    text is analysed, and nothing is rewritten: postings and term statistics deltas are appended. A
    release supports at most one such update.
    """
    text_struct = f"struct({', '.join(FIELDS)})"
    versions = before.selectExpr("id", f"{text_struct} AS old").join(
        after.selectExpr("id", f"{text_struct} AS new"), "id", "full"
    )
    diff = versions.filter("old IS DISTINCT FROM new")
    changes = materialize(
        diff.selectExpr(
            "id", "old IS NULL AS is_new", "new IS NULL AS is_gone", "new.*"
        )
    )
    stale_ids = changes.filter("NOT is_new").select("id")
    stale_terms = _DOCUMENT_TERMS.fetch(release, KeySet(stale_ids)).selectExpr(
        "inline(terms)"
    )

    DOCUMENTS.revise(release, before, after)
    table = _postings_table(release.notes["term_buckets"])
    table.revise(release, stale_ids, analysis.postings(changes.filter("NOT is_gone")))
    release.notes["indexed_documents"] += changes.selectExpr(
        "count_if(is_new) - count_if(is_gone)"
    ).first()[0]
    new_postings = table.added_by(release)
    _DOCUMENT_TERMS.revise(release, stale_ids, _terms_per_document(new_postings))
    deltas = (
        _term_counts(new_postings)
        .drop("id")
        .union(stale_terms.selectExpr("term", "-1 AS docs", "-hits AS hits"))
    )
    release.append("terms", _TERMS.add_up(deltas), _TERMS_LAYOUT)


def compact_index(release: Release) -> None:
    """Compact an index after many updates, so that searches read only live rows.

    No text is reanalysed, and the old files are replaced only if the checksums of the live content match.
    """
    before = SearchIndex(release)
    postings = before.postings.drop("bucket")
    terms = before.terms
    DOCUMENTS.rewrite(release, before.documents)
    _write_full_index(release, postings, release.notes["term_buckets"])
    verify_copies_match(
        postings.columns, {"before": postings, "after": release.read("postings")}
    )
    verify_copies_match(
        terms.columns, {"before": terms, "after": release.read("terms")}
    )


def _write_full_index(release: Release, postings: DataFrame, num_buckets: int) -> None:
    table = _postings_table(num_buckets)
    table.rewrite(release, postings)
    stored_postings = table.read(release)
    release.replace(
        "terms", _TERMS.add_up(_term_counts(stored_postings)), _TERMS_LAYOUT
    )
    _DOCUMENT_TERMS.rewrite(release, _terms_per_document(stored_postings))
    release.notes["term_buckets"] = num_buckets


def _postings_table(num_buckets: int) -> RevisedTable:
    return RevisedTable("postings", "id", bucket_layout("term", num_buckets))


def _term_counts(postings: DataFrame) -> DataFrame:
    return postings.selectExpr(
        "id",
        "term",
        "1 AS docs",
        f"{' + '.join(f'size({field})' for field in FIELDS)} AS hits",
    )


def _terms_per_document(postings: DataFrame) -> DataFrame:
    return (
        _term_counts(postings)
        .groupBy("id")
        .agg(F.expr("sort_array(collect_list(struct(term, hits))) AS terms"))
    )
