"""Brute-force reference implementation of search, used to verify the Spark jobs."""

import itertools
import math
from collections import Counter, defaultdict
from functools import cache

from tests.support import plain_text
from tests.support.plain_text import WORD_PATTERN, strip_html, tokenize

FIELDS = ("title", "description")
stem = cache(plain_text.stem)


def parse_query(query: str) -> list[tuple[int, str, tuple[str, ...]]]:
    """Return (query position, token, allowed fields) for each searchable token, or [] for an empty or invalid query."""
    fields, tokens = FIELDS, []
    for part in query.split():
        if not part.startswith("@"):
            tokens += [(token, fields) for token in WORD_PATTERN.findall(part.lower())]
        elif part[1:] in FIELDS:
            fields = (part[1:],)
        else:
            return []
    return [
        (query_pos, token, allowed_fields)
        for query_pos, (token, allowed_fields) in enumerate(tokens, 1)
        if len(token) > 1
    ]


def percolate(searches: list[dict], document: dict) -> list[dict]:
    tokens_by_field = {field: set(tokenize(document.get(field))) for field in FIELDS}
    parsed_searches = [
        (search, parse_query(search["query_text"])) for search in searches
    ]
    return [
        search
        for search, query_tokens in parsed_searches
        if query_tokens
        and all(
            any(token in tokens_by_field[field] for field in allowed_fields)
            for _, token, allowed_fields in query_tokens
        )
    ]


class ReferenceIndex:
    def __init__(self, documents: list[dict]):
        self.documents = {document["id"]: document for document in documents}
        self.positions = defaultdict(
            lambda: defaultdict(lambda: {field: [] for field in FIELDS})
        )
        for document, field in itertools.product(documents, FIELDS):
            for position, token in enumerate(tokenize(document[field]), 1):
                if len(token) > 1:
                    self.positions[stem(token)][document["id"]][field].append(position)

    def postings(self) -> list[tuple]:
        return [
            (term, doc_id, field, len(positions), positions)
            for term, docs in self.positions.items()
            for doc_id, fields in docs.items()
            for field, positions in fields.items()
            if positions
        ]

    def counts(self, term: str) -> tuple[int, int]:
        docs = self.positions.get(term, {})
        return len(docs), sum(
            len(positions) for fields in docs.values() for positions in fields.values()
        )

    def ranked(
        self, query: str, phrase: bool = False, within: int | None = None
    ) -> list[tuple[int, int]]:
        """Return (id, weight) for every matching document, ordered by descending weight."""
        query_terms = [
            (query_pos, stem(token), allowed_fields)
            for query_pos, token, allowed_fields in parse_query(query)
        ]
        if not phrase:
            query_terms = [
                entry
                for i, entry in enumerate(query_terms)
                if entry[1] not in [term for _, term, _ in query_terms[:i]]
            ]
        doc_id_sets = [set(self.positions.get(term, ())) for _, term, _ in query_terms]
        weights = {
            doc_id: self._weight(doc_id, query_terms, phrase, within)
            for doc_id in set.intersection(*doc_id_sets or [set()])
        }
        return sorted(
            ((doc_id, weight) for doc_id, weight in weights.items() if weight),
            key=lambda hit: (-hit[1], hit[0]),
        )

    def _weight(
        self, doc_id: int, query_terms: list, phrase: bool, within: int | None
    ) -> int | None:
        if not all(
            any(self.positions[term][doc_id][field] for field in allowed_fields)
            for _, term, allowed_fields in query_terms
        ):
            return None
        phrase_score = 0
        for field in FIELDS:
            position_lists = [
                self.positions[term][doc_id][field] if field in allowed_fields else []
                for _, term, allowed_fields in query_terms
            ]
            offset_counts = Counter(
                pos - query_pos
                for (query_pos, _, _), positions in zip(query_terms, position_lists)
                for pos in positions
            )
            max_aligned_terms = max(offset_counts.values(), default=0)
            is_within_window = within is None or any(
                max(combination) - min(combination) + 1 - len(query_terms) < within
                for combination in itertools.product(*position_lists)
            )
            phrase_score += (
                max_aligned_terms
                if is_within_window
                and (max_aligned_terms == len(query_terms) or not phrase)
                else 0
            )
        num_docs, bm25_score = len(self.documents), 0.0
        for _, term, _ in query_terms:
            term_freq = sum(map(len, self.positions[term][doc_id].values()))
            doc_freq = len(self.positions[term])
            bm25_score += (
                term_freq
                / (term_freq + 1.2)
                * math.log((num_docs - doc_freq + 1) / doc_freq)
                / (2 * math.log(num_docs + 1))
            )
        return phrase_score and 1000 * phrase_score + math.floor(
            1000 * (0.5 + bm25_score / len(query_terms))
        )

    def distance_score(self, doc_id: int, query: str) -> float:
        terms = {stem(token) for _, token, _ in parse_query(query)}
        tokens = [
            token
            for field in FIELDS
            for token in tokenize(self.documents[doc_id][field])
        ]
        hits = [
            (position, stem(token))
            for position, token in enumerate(tokens)
            if stem(token) in terms
        ]
        distances = [
            pos_b - pos_a
            for (pos_a, term_a), (pos_b, term_b) in itertools.combinations(hits, 2)
            if term_a != term_b and pos_b - pos_a <= 100
        ]
        return round(
            1.0
            - math.prod(
                1 - 0.1 * math.sqrt(1 / (1.005 + 0.05 * math.exp(d / 1.5 - 2)))
                for d in distances
            ),
            6,
        )


def build_snippet(html: str | None, query: str) -> str | None:
    terms = {stem(token) for _, token, _ in parse_query(query)}
    text = strip_html(html) or ""
    original_offsets = [i for i, char in enumerate(text) for _ in char.lower()]
    token_spans = [
        (
            original_offsets[match.start()],
            original_offsets[match.end() - 1] + 1,
            stem(match[0]) in terms,
        )
        for match in WORD_PATTERN.finditer(text.lower())
    ]
    first_hit = next(
        (i for i, (_, _, is_hit) in enumerate(token_spans) if is_hit), None
    )
    if first_hit is None:
        return None
    snippet_spans = token_spans[max(first_hit - 5, 0) : first_hit + 6]
    parts, prev_end = [], snippet_spans[0][0]
    for start, end, is_hit in snippet_spans:
        parts += [
            text[prev_end:start],
            f"<b>{text[start:end]}</b>" if is_hit else text[start:end],
        ]
        prev_end = end
    return "".join(parts)
