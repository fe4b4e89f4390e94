"""The searchable corpus interface, and a scan-based implementation that needs no index."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.functions.sqltext import array_literal, let, literal
from tillstone.functions.stemming import word_form_prefix, stem
from tillstone.functions.text import (
    WORD_CHARACTERS,
    html_words,
    is_searchable,
    strip_markup,
)
from tillstone.operators.relational import with_column_evaluated_once
from tillstone.runtime.scratch import materialize
from tillstone.runtime.sizing import repartition_for_parallelism
from tillstone.search.analysis import FIELDS
from tillstone.search.scoring import term_frequency

# Stemming turns ё into е, and which form a sigma takes can depend on the markup next to it.
_LETTER_VARIANTS = {"ё": "е", "ς": "σ"}


class Corpus(Protocol):
    """A searchable document collection: a `DocumentScan` or a stored `SearchIndex`."""

    documents: DataFrame

    def focused_on(self, terms: Sequence[str]) -> "Corpus":
        """Return a corpus that provides both statistics and matches for these terms from a single text scan."""

    def term_statistics(self, terms: Sequence[str]) -> DataFrame:
        """Return each `term`'s document frequency (`docs`), occurrences (`hits`) and the corpus size (`documents`).

        Terms must be distinct. A term may have no rows, or several whose `docs` and `hits` must be summed.
        """

    def find(self, terms: Sequence[str], documents: DataFrame) -> DataFrame:
        """Return the `id` and `hits` (positions per term and field) of documents that contain all terms.

        Only matches in `documents` are needed; implementations may defer that filter to `describe`.
        """

    def describe(self, matches: DataFrame, documents: DataFrame) -> DataFrame:
        """Return the rows of `matches` that are in `documents`, enriched with the document columns."""

    def describe_page(self, page: DataFrame) -> DataFrame:
        """Like `describe`, for one page of results. Reads only the documents on that page."""


class DocumentScan:
    """Search by scanning the documents, which is far cheaper than indexing them for a few queries.

    Tokens are never shuffled. A document is tokenized only if it contains the term prefixes, and a
    word is stemmed only if it starts with one of them.
    """

    def __init__(self, documents: DataFrame):
        self.documents = documents

    def focused_on(self, terms: Sequence[str]) -> Corpus:
        candidate = F.when(
            F.expr(_all_terms_prefilter(terms)), F.struct(*self.documents.columns)
        ).alias("candidate")
        return _FocusedScan(materialize(self._form_counts(terms, candidate)))

    def term_statistics(self, terms: Sequence[str]) -> DataFrame:
        form_counts = self._form_counts(terms)
        stemmed = form_counts.selectExpr(
            "documents", f"transform(forms, word -> {stem('word')}) AS found"
        )
        per_term = stemmed.selectExpr("*", f"explode({array_literal(terms)}) AS term")
        return per_term.groupBy("term").agg(
            F.expr("sum(if(array_contains(found, term), documents, 0)) AS docs"),
            F.expr(
                "sum(documents * (size(found) - size(array_remove(found, term)))) AS hits"
            ),
            F.expr("sum(documents) AS documents"),
        )

    def find(self, terms: Sequence[str], documents: DataFrame) -> DataFrame:
        candidates = repartition_for_parallelism(
            documents.filter(_all_terms_prefilter(terms)), "id"
        )
        with_hits = with_column_evaluated_once(
            candidates, "hits", F.expr(_hits_sql(terms))
        )
        return with_hits.filter(f"forall(hits, hit -> {term_frequency('hit')} > 0)")

    def describe(self, matches: DataFrame, documents: DataFrame) -> DataFrame:
        return matches

    def describe_page(self, page: DataFrame) -> DataFrame:
        return page

    def _form_counts(
        self, terms: Sequence[str], *extra_group_columns: Column
    ) -> DataFrame:
        """Count documents grouped by their word `forms`, so each group's forms are stemmed only once."""
        forms = F.expr(
            f"sort_array(concat({', '.join(_candidate_words_sql(field, terms) for field in FIELDS)})) AS forms"
        )
        return (
            repartition_for_parallelism(self.documents, "id")
            .groupBy(forms, *extra_group_columns)
            .agg(F.expr("count(*) AS documents"))
        )


class _FocusedScan(DocumentScan):
    """The materialized result of one scan: word form counts and the documents that may contain all terms."""

    def __init__(self, counts: DataFrame):
        super().__init__(counts.filter("candidate IS NOT NULL").select("candidate.*"))
        self._counts = counts

    def _form_counts(
        self, terms: Sequence[str], *extra_group_columns: Column
    ) -> DataFrame:
        return self._counts.groupBy("forms").agg(F.expr("sum(documents) AS documents"))


def _all_terms_prefilter(terms: Sequence[str]) -> str:
    term_predicates = (
        " OR ".join(_term_prefilter(field, term) for field in FIELDS) for term in terms
    )
    return f"({') AND ('.join(term_predicates)})"


def _prefix_match_sql(function: str, text: str, term: str) -> str:
    """Build SQL that tests lowercase text for a term's word form prefix, using `contains` or `startswith`."""
    prefix = word_form_prefix(term)
    for variant, letter in _LETTER_VARIANTS.items():
        prefix = prefix.replace(variant, letter)
        if letter in prefix:
            text = f"replace({text}, '{variant}', '{letter}')"
    return f"{function}({text}, {literal(prefix)})"


def _term_prefilter(field: str, term: str) -> str:
    """Build SQL that tests raw HTML for a term's prefix. Safe because stripping markup never joins letters."""
    return _prefix_match_sql("contains", f"lower({field})", term)


def _candidate_words_sql(field: str, terms: Sequence[str]) -> str:
    """Build SQL that extracts the words starting with a term's prefix, without tokenizing the whole field."""
    # Java lookbehind works on code points only if the pattern itself contains a non-BMP character.
    letter = f"[{WORD_CHARACTERS}\N{MATHEMATICAL BOLD SMALL A}]"
    prefixes = [word_form_prefix(term).replace("е", "[её]") for term in terms]
    pattern = f"(?:{'|'.join(f'{prefix}(?<!{letter}{prefix})' for prefix in prefixes)}){letter}*"
    extracted_words = (
        f"regexp_extract_all(lower({strip_markup(field)}), {literal(pattern)}, 0)"
    )
    has_any_prefix = " OR ".join(_term_prefilter(field, term) for term in terms)
    return f"if({has_any_prefix}, filter({extracted_words}, word -> {is_searchable('word')}), array())"


def _hits_sql(terms: Sequence[str]) -> str:
    word = "words[n - 1]"
    has_any_prefix = " OR ".join(
        _prefix_match_sql("startswith", word, term) for term in terms
    )
    candidate_positions = f"filter(sequence(0, size(words)), n -> n > 0 AND ({has_any_prefix}) AND {is_searchable(word)})"
    terms_by_field = f"""transform(array({", ".join(map(html_words, FIELDS))}),
                              words -> transform({candidate_positions}, n -> struct(n, {stem(word)} AS term)))"""
    position_exprs = (
        f"filter(found[{field_no}], entry -> entry.term = term).n AS {field}"
        for field_no, field in enumerate(FIELDS)
    )
    return let(
        "found",
        terms_by_field,
        f"transform({array_literal(terms)}, term -> struct({', '.join(position_exprs)}))",
    )
