import random
import struct
import time
from datetime import datetime, timedelta, timezone

import pytest
import xxhash
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from tests.support import plain_text
from tests.support.compare import assert_rows_equal, collect_rows
from tillstone.functions import hashing, text, times
from tillstone.functions.numbers import readable_size, safe_ratio
from tillstone.functions.sqltext import array_literal, literal
from tillstone.functions.stemming import word_form_prefix, stem, stem_word
from tillstone.runtime.constants import evaluate_constant
from tillstone.search.query import analyse, query_words

# Word/stem pairs from the published Porter and Snowball examples.
PUBLISHED_STEMS = """
    caresses caress  ponies poni  cats cat  feed feed  agreed agre  plastered plaster  bled bled  motoring motor
    sing sing  conflated conflat  troubled troubl  sized size  hopping hop  falling fall  hissing hiss  fizzed fizz
    failing fail  filing file  happy happi  sky sky  relational relat  rational ration  conformabli conform
    triplicate triplic  replacement replac  adoption adopt  probate probat  rate rate  controll control  roll roll
    generalizations gener  oscillators oscil  вагоне вагон  важная важн  важнейшими важн  важности важност
    валялась валя  павшая павш  пакостей пакост  противоестественном противоестествен
""".split()


def compute_stems(spark, words) -> dict[str, str]:
    words_df = spark.range(1).select(
        F.explode(F.split(F.lit(" ".join(words)), " ")).alias("word")
    )
    return dict(words_df.selectExpr("word", f"{stem('word')} AS term").collect())


def test_stem_matches_published_examples(spark):
    expected = dict(zip(PUBLISHED_STEMS[::2], PUBLISHED_STEMS[1::2]))
    unchanged = {word: word for word in ("is", "cafés", "mp3s", "игроvые", "x_ing")}
    assert compute_stems(spark, [*expected, *unchanged]) == expected | unchanged


def test_stem_matches_reference_implementation_on_random_words(spark):
    rng = random.Random(7)
    english_suffixes = [
        rule.split(">")[0]
        for rules, _ in plain_text.PORTER_STEPS
        for rule in rules.split()
    ]
    english_suffixes += "s ss sses ies eed ed ing y e l at bl iz ility ly".split() * 3
    russian_suffixes = (
        " ".join(plain_text.RUSSIAN_SUFFIXES.values())
        .replace("|", "ост ость ейш ейше нн")
        .split()
    )
    words = {
        "".join(
            rng.choices(letters, k=rng.randint(0, 6))
            + rng.choices(suffixes, k=rng.randint(1, 3))
        )
        for letters, suffixes in (
            ("aeiouybltswxnz", english_suffixes),
            ("аеёиоыянствлш", russian_suffixes),
        )
        for _ in range(30_000)
    }
    actual = compute_stems(spark, words)
    assert actual == {word: plain_text.stem(word) for word in words}
    assert actual == {word: stem_word(word) for word in words}
    assert all(
        word.replace("ё", "е").startswith(word_form_prefix(term))
        for word, term in actual.items()
    )


def test_stem_handles_very_long_words_without_truncation(spark):
    words = ["ba" * 50_000 + "tions", "ба" * 50_000 + "ностями", "ба" * 50_000 + "к"]
    assert compute_stems(spark, words) == {
        word: plain_text.stem(word) for word in words
    }


@pytest.mark.parametrize("short_bytes", [0, 1024], ids=["as_if_long", "short"])
def test_html_to_text_matches_reference_on_malformed_html(
    spark, monkeypatch, short_bytes
):
    monkeypatch.setattr(text, "_SHORT_HTML_BYTES", short_bytes)
    # Synthetic, intentionally malformed HTML fragments.
    fragments = "< > <b> </ <!-- --> <! <script> <SCRIPT </script> <style/ </STYLE\n> <scripts>".split(
        " "
    )
    fragments += "& amp; lt; &nbsp; &#39; a Я 1".split()
    rng = random.Random(3)
    pages = [
        "".join(rng.choices([*fragments, " ", "\t", "\r\n"], k=rng.randint(0, 12)))
        for _ in range(3000)
    ]
    actual = evaluate_constant(
        spark,
        f"transform(split({literal('|'.join(pages))}, '[|]'), page -> {text.html_to_text('page')})",
    )
    assert actual == [plain_text.strip_html(page) for page in pages]


# The markup is intentionally unclosed. `left_of_it` is what remains of each opener after cleaning.
@pytest.mark.parametrize(
    ("opener", "left_of_it"),
    [("<a", "<a"), ("<!-- >", ""), ("<script>", ""), ("<style>", "")],
)
def test_html_to_text_handles_large_unclosed_markup_within_time_limit(
    spark, opener, left_of_it
):
    count = 2**20 // len(opener)
    start_time = time.monotonic()
    html = f"'<!--x--><script>x</script><style>x</style>' || repeat({literal(opener)}, {count}) || 'end'"
    cleaned = evaluate_constant(
        spark, f"transform(array({html}), page -> {text.html_to_text('page')})"
    )
    assert cleaned == [left_of_it * count + "end"]
    assert time.monotonic() - start_time < 20


@settings(max_examples=10, deadline=None, database=None)
@given(strategies.lists(strategies.text(), max_size=30))
def test_sql_literals_round_trip_arbitrary_strings(spark, texts):
    texts = [*texts, "${spark.app.name}", "\\%\\_", "it's \\' \\u0041"]
    assert evaluate_constant(spark, array_literal(texts)) == texts


def test_sql_and_python_query_analysers_match(spark):
    fragments = [
        "@title",
        "@description",
        "@",
        "@x",
        "Games",
        "a",
        "ЁЛКИ",
        "İx",
        "ΟΣ",
        "x²_Ⅷ",
        "é",
        "-",
        " ",
        " ",
        " ",
        "\n",
        "\xa0",
    ]
    rng = random.Random(4)
    queries = [
        "".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(2000)
    ]
    actual = evaluate_constant(
        spark,
        f"transform(split({literal('|'.join(queries))}, '[|]'), text -> {query_words('text')})",
    )
    assert [[tuple(word) for word in words] for words in actual] == [
        list(analyse(query)) for query in queries
    ]


def test_trigrams_count_characters_not_bytes(spark):
    assert evaluate_constant(spark, text.trigrams(literal("😀a\n😀a\nя"))) == [
        "😀a\n",
        "a\n😀",
        "\n😀a",
        "a\nя",
    ]


def test_shard_assignment_matches_reference_xxh64(spark):
    keys = [0, 1, -1, 2**63 - 1, -(2**63), *range(1000, 1200)]
    shard_counts = (1, 2, 3, 7, 2**31 - 1)
    actual_df = spark.createDataFrame([(key,) for key in keys], "key bigint").select(
        "key", *(hashing.shard_of(n, "key") for n in shard_counts)
    )
    assert_rows_equal(
        actual_df,
        [
            (
                key,
                *(
                    xxhash.xxh64_intdigest(struct.pack("<q", key)) % n + 1
                    for n in shard_counts
                ),
            )
            for key in keys
        ],
    )


def test_checksum_wraps_around_and_distinguishes_null_positions(spark):
    df = spark.sql(
        "VALUES ('a', NULL), (NULL, 'a'), ('a', ''), ('', 'a') AS pairs(one, other)"
    )
    hashes = [
        value for (value,) in df.select(hashing.row_hash("one", "other")).collect()
    ]
    assert len(set(hashes)) == 4
    assert collect_rows(df.agg(hashing.checksum(hashing.row_hash("one", "other")))) == [
        (sum(hashes) % 2**64,)
    ]


def test_timestamp_conversions_ignore_session_time_zone(spark):
    time_in_dst_gap = datetime(2026, 3, 8, 2, 30)
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    seconds = times.epoch_seconds(times.time_literal(time_in_dst_gap))
    assert evaluate_constant(session, seconds) == 1772937000
    assert (
        evaluate_constant(session, times.from_epoch_seconds(seconds)) == time_in_dst_gap
    )
    just_before_epoch = datetime(
        1970, 1, 1, 2, 59, 59, 500000, timezone(timedelta(hours=3))
    )
    assert (
        evaluate_constant(
            session, times.epoch_seconds(times.time_literal(just_before_epoch))
        )
        == -1
    )


def test_readable_size_and_safe_ratio(spark):
    expected_by_size = {
        0: "0.00 B",
        1023: "1023.00 B",
        1024: "1.00 KiB",
        3584: "3.50 KiB",
        2**30 - 1: "1024.00 MiB",
        2**50: "1024.00 TiB",
    }
    assert evaluate_constant(
        spark, F.transform(F.lit(list(expected_by_size)), readable_size)
    ) == list(expected_by_size.values())
    assert evaluate_constant(
        spark,
        F.array(safe_ratio(F.lit(2), F.lit(3), 2), safe_ratio(F.lit(2), F.lit(0), 2)),
    ) == [0.67, None]
