"""Search texts: words, each perhaps limited to a field by an earlier `@title` or `@description`.

A text that names any other field is void. `analyse` takes a single text, and `query_words` does the
same as a Spark expression for a table of saved ones.
"""

import re
from dataclasses import dataclass
from typing import NamedTuple

from tillstone.functions.sqltext import let, literal
from tillstone.functions.stemming import stem, stem_word
from tillstone.functions.text import MIN_WORD_LENGTH, is_searchable, words
from tillstone.search.analysis import FIELDS

_FIELD_NAME = rf"({'|'.join(FIELDS)})(?!\S)"
_FIELD_MARKER_BOUNDARY = literal(r"(?U)(?<!\S)(?=@)")
_KNOWN_FIELD_MARKER = literal(rf"(?U)^@{_FIELD_NAME}")
_UNKNOWN_FIELD_MARKER = literal(rf"(?U)(?<!\S)@(?!{_FIELD_NAME})")


class QueryWord(NamedTuple):
    """A searchable word in a query. `field` is None if it can match any field."""

    word_no: int
    word: str
    term: str
    field: str | None


@dataclass(frozen=True)
class Query:
    """A query that requires all `words`, with an optional phrase or proximity constraint.

    With `phrase`, one field must contain them as an exact phrase. With `within`, one field must
    contain them in any order, with fewer than that many other words between them.
    """

    words: tuple[QueryWord, ...]
    phrase: bool = False
    within: int | None = None

    @classmethod
    def of(
        cls, text: str, *, phrase: bool = False, within: int | None = None
    ) -> "Query":
        """Parse a query string. Unless it is a phrase, keep only the first occurrence of each term."""
        if phrase and within is not None:
            raise ValueError("a search asks for a phrase or for nearness, not both")
        if within is not None and within < 1:
            raise ValueError("two different words are at least 1 apart")
        parsed_words = analyse(text)
        first_by_term = {word.term: word for word in reversed(parsed_words)}
        return cls(
            tuple(
                word
                for word in parsed_words
                if phrase or first_by_term[word.term] is word
            ),
            phrase,
            within,
        )

    @property
    def terms(self) -> list[str]:
        return [word.term for word in self.words]


def analyse(text: str) -> list[QueryWord]:
    """Return every searchable word in a query string, including duplicates."""
    field, parsed_words = None, []
    for token in text.split():
        if not token.startswith("@"):
            parsed_words += [
                (word, field) for word in re.findall(r"\w+", token.lower())
            ]
        elif (field := token[1:]) not in FIELDS:
            return []
    numbered = (
        QueryWord(word_no, word, stem_word(word), field)
        for word_no, (word, field) in enumerate(parsed_words, 1)
    )
    return [entry for entry in numbered if len(entry.word) >= MIN_WORD_LENGTH]


def query_words(text: str, stemmed: bool = True) -> str:
    """Build SQL for a query's searchable words, as an array of structs shaped like `QueryWord`."""
    section_words = words(f"regexp_replace(section, {_KNOWN_FIELD_MARKER}, '')")
    section_field = f"nullif(regexp_extract(section, {_KNOWN_FIELD_MARKER}), '')"
    parsed_words = f"""flatten(transform(
        split({text}, {_FIELD_MARKER_BOUNDARY}),
        section -> transform({section_words}, word -> struct(word, {section_field} AS field))))"""
    term = stem("entry.word") if stemmed else "entry.word"
    numbered = f"""transform(
        {parsed_words}, (entry, i) -> struct(i + 1 AS word_no, entry.word AS word, {term} AS term, entry.field AS field))"""
    return f"if({text} RLIKE {_UNKNOWN_FIELD_MARKER}, array(), filter({numbered}, entry -> {is_searchable('entry.word')}))"


def deduplicate_terms(words_sql: str) -> str:
    """Build SQL that deduplicates `query_words` entries by term, keeping the first occurrence."""
    return let(
        "entries",
        words_sql,
        "filter(entries, (entry, i) -> array_position(entries.term, entry.term) = i + 1)",
    )
