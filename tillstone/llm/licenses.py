"""Licence detection using an exact set-containment join of text blocks with templates. Runs entirely in the JVM.

A block matches a template if it contains a given fraction of the template's distinct words. With words
ordered by ascending corpus frequency, three filters prune candidate pairs without losing a
match (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008):

- prefix: a block allowed to miss `m` of a template's words must contain one of its `m + 1` rarest;
- length: the block must have at least as many template words as the minimum overlap;
- position: enough words must follow the first shared word on both sides.

Blocks are sliding windows of words with 50% overlap, so notices that span line breaks are detected.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.llm.frames import sanitized_text
from tillstone.operators.joins import lookup_join
from tillstone.runtime.constants import values_table
from tillstone.runtime.scratch import materialize

# Words consist of ASCII letters, digits and any non-ASCII characters. Only A to Z are lower-cased.
_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
_TRANSLATE_FROM = string.ascii_uppercase + _SEPARATORS
_TRANSLATE_TO = string.ascii_lowercase + " " * len(_SEPARATORS)

_MIN_STRIDE = 32


@dataclass(frozen=True)
class LicenseTemplate:
    """Text that identifies a licence. A `verbatim` template matches only where its words appear consecutively."""

    label: str
    text: str
    verbatim: bool = False

    @property
    def words(self) -> list[str]:
        return [
            word
            for word in self.text.translate(
                str.maketrans(_TRANSLATE_FROM, _TRANSLATE_TO)
            ).split(" ")
            if word
        ]


# Three key phrases, followed by the standard notices and opening sentences of common public licences.
TEMPLATES = (
    LicenseTemplate("cc-by", "cc by", verbatim=True),
    LicenseTemplate("gpl", "general public license", verbatim=True),
    LicenseTemplate("reserved", "all rights reserved", verbatim=True),
    LicenseTemplate("agpl", "under the terms of the GNU Affero General Public License"),
    LicenseTemplate("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    LicenseTemplate("cc-by-nc", "Licensed under CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial License"),
    LicenseTemplate("cc-by-sa", "Licensed under CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike License"),
    LicenseTemplate("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    LicenseTemplate("gpl-2.0", "under the GNU General Public License, version 2"),
    LicenseTemplate("gpl-3.0", "under the GNU General Public License, version 3"),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
    ),
    LicenseTemplate("lgpl", "under the terms of the GNU Lesser General Public License"),
    LicenseTemplate("mit", "Licensed under the MIT License"),
    LicenseTemplate("mit", "Released under the MIT License"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.9,
) -> DataFrame:
    """Find the templates whose word containment in some block of a document is at least `threshold`.

    Expects `doc_id` and `text`. Returns these columns for each input row, with 0-based word positions:

    - `doc_id` and `n_words`;
    - `matches`: the `first_word` of every matching block, with its `label` and `containment`;
    - `places`: the `first_word` and `label` of every occurrence of a verbatim template;
    - `labels`: the sorted, distinct labels of the matches; `score`: their highest containment, or 0.

    Null text is treated as empty, and each text is read once in full, whatever its length. Duplicate
    rows get the same result, a null id is treated like any other id, and extra columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the containment threshold must be above 0 and at most 1, not {threshold}"
        )
    if not templates or not all(template.words for template in templates):
        raise ValueError("a scan needs templates, each with at least one word")
    spark = docs.sparkSession
    vocabulary = sorted({word for template in templates for word in template.words})
    stride = max(_MIN_STRIDE, *(len(template.words) for template in templates))

    doc_hits = materialize(_extract_template_words(docs, vocabulary))
    ranks = _rank_words_by_rarity(doc_hits, vocabulary)
    prefix_words = {
        word
        for template in templates
        for word in _prefix_tokens(template, ranks, threshold)
    }
    # The prefix filter also applies to whole documents, so most are pruned before being split into blocks.
    candidate_docs = doc_hits.filter(
        F.exists("hits.word", lambda word: word.isin(sorted(prefix_words)))
    )
    matches = _prefix_filter_join(
        _blocks(candidate_docs, ranks, stride),
        _build_prefix_index(spark, templates, ranks, threshold),
        stride,
    )

    doc_matches = matches.groupBy("doc_key", "n_words").agg(
        F.expr(
            "array_sort(collect_set(struct(first_word, label, containment))) AS matches"
        ),
        F.expr("array_sort(flatten(collect_list(places))) AS places"),
    )
    return lookup_join(
        doc_hits.drop("hits"), doc_matches, ["doc_key", "n_words"], "left"
    ).selectExpr(
        "doc_id",
        "n_words",
        "coalesce(matches, array()) AS matches",
        "coalesce(places, array()) AS places",
        "coalesce(array_sort(array_distinct(matches.label)), array()) AS labels",
        "coalesce(array_max(matches.containment), 0D) AS score",
    )


def _extract_template_words(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Extract each text's template words and their positions as `hits`. Other words cannot affect the overlap."""
    words = F.array_remove(
        F.split(F.translate(sanitized_text(), _TRANSLATE_FROM, _TRANSLATE_TO), " "), ""
    )

    def to_hit(word: Column, position: Column) -> Column:
        return F.when(
            word.isin(vocabulary),
            F.struct(position.alias("position"), word.alias("word")),
        )

    tokenized = docs.select(
        "doc_id", F.xxhash64("doc_id", "text").alias("doc_key"), words.alias("words")
    )
    hits = F.array_compact(F.transform("words", to_hit))
    return tokenized.select(
        "doc_id",
        "doc_key",
        F.size("words").cast("long").alias("n_words"),
        hits.alias("hits"),
    )


def _rank_words_by_rarity(doc_hits: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """Rank the template words by ascending corpus frequency. Only one count per word is collected to the driver."""
    counts = dict(
        doc_hits.select(F.explode("hits.word").alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: rank
        for rank, word in enumerate(
            sorted(vocabulary, key=lambda word: counts.get(word, 0))
        )
    }


def _min_overlap(template: LicenseTemplate, threshold: float) -> int:
    return math.ceil(Fraction(str(threshold)) * len(set(template.words)))


def _prefix_tokens(
    template: LicenseTemplate, ranks: dict[str, int], threshold: float
) -> list[str]:
    words_by_rarity = sorted(set(template.words), key=ranks.get)
    return words_by_rarity[
        : len(words_by_rarity) - _min_overlap(template, threshold) + 1
    ]


def _build_prefix_index(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    ranks: dict[str, int],
    threshold: float,
) -> DataFrame:
    """Build one row per template and prefix word, with the template's word ranks in text order and as a sorted set."""
    entries = [
        (
            ranks[word],
            position,
            template.label,
            template.verbatim,
            _min_overlap(template, threshold),
            [ranks[template_word] for template_word in template.words],
        )
        for template in templates
        for position, word in enumerate(_prefix_tokens(template, ranks, threshold))
    ]
    schema = "token int, template_place int, label string, verbatim boolean, needed int, wording string"
    index = values_table(spark, entries, schema).withColumn(
        "wording", F.from_json("wording", "array<int>")
    )
    return index.withColumn("template", F.sort_array(F.array_distinct("wording")))


def _blocks(doc_hits: DataFrame, ranks: dict[str, int], stride: int) -> DataFrame:
    """Group hits into windows of two strides, each with sorted distinct `tokens` and a `token_at` map by position."""
    rank_table = values_table(
        doc_hits.sparkSession, ranks.items(), "word string, token int"
    )
    hits = doc_hits.select("doc_key", "n_words", F.inline("hits")).join(
        F.broadcast(rank_table), "word"
    )
    stride_start = F.col("position") - F.col("position") % stride
    block_hits = hits.withColumn(
        "first_word", F.explode(F.array(stride_start - stride, stride_start))
    )
    return (
        block_hits.filter("first_word >= 0")
        .groupBy("doc_key", "n_words", "first_word")
        .agg(
            F.expr("sort_array(collect_set(token)) AS tokens"),
            F.expr(
                "map_from_entries(collect_set(struct(position, token))) AS token_at"
            ),
        )
    )


def _prefix_filter_join(blocks: DataFrame, index: DataFrame, stride: int) -> DataFrame:
    """Join blocks to templates on their rarest shared token, prune the candidates and verify their overlap."""
    probes = blocks.select("*", F.posexplode("tokens").alias("block_place", "token"))
    length_filter = F.expr("size(tokens) >= needed")
    position_filter = F.expr(
        "least(size(tokens) - block_place, size(template) - template_place) >= needed"
    )
    is_first_shared_token = F.expr(
        "NOT arrays_overlap(slice(tokens, 1, block_place), template)"
    )
    candidates = probes.join(F.broadcast(index), "token").filter(
        length_filter & position_filter & is_first_shared_token
    )
    with_overlap = candidates.withColumn(
        "overlap", F.size(F.array_intersect("tokens", "template"))
    )
    # Assign each occurrence to the block whose first half contains its start. It always ends within that block.
    verbatim_starts = f"""filter(map_keys(token_at), start -> verbatim AND start < first_word + {stride}
        AND transform(wording, (expected, step) -> try_element_at(token_at, start + step)) = wording)"""
    matches = with_overlap.filter("overlap >= needed").selectExpr(
        "*",
        "overlap / size(template) AS containment",
        f"transform({verbatim_starts}, start -> struct(start AS first_word, label)) AS places",
    )
    return matches.filter("NOT verbatim OR size(places) > 0")
