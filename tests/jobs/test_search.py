import re
from collections import Counter, defaultdict

import pytest

from tests.support import plain_search
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    get_query_plan,
    collect_rows,
    find_table_scans,
)
from tests.support.plain_catalog import parse_json, replay_changes
from tests.support.plain_search import FIELDS, ReferenceIndex, stem
from tests.support.plain_text import strip_html, tokenize
from tests.support.tables import assert_files_sorted, read_rows, stored_rows
from tillstone.plans import search, upkeep
from tillstone.plans.search import sql
from tillstone.plans.search.collection import update_collection
from tillstone.plans.search.lookups import NAME_INDEX, TAG_INDEX
from tillstone.search import lexemes
from tillstone.search.analysis import explode_postings_by_field
from tillstone.search.index import SearchIndex, compact_index
from tillstone.sources.schemas import SCHEMAS
from tillstone.sources.store import Release, Store
from tillstone.sources.tables import read_table


@pytest.fixture(scope="module")
def plain(data_dir) -> ReferenceIndex:
    return ReferenceIndex(read_rows(data_dir, "products"))


@pytest.fixture(scope="module")
def built(spark, data_dir, tmp_path_factory):
    """Build the catalog search index and return its directory and the postings DataFrame."""
    index_dir = str(tmp_path_factory.mktemp("index"))
    return index_dir, search.build_search_index(spark, data_dir, index_dir)


@pytest.fixture(params=["scan", "index"])
def index(request) -> str | None:
    return request.getfixturevalue("built")[0] if request.param == "index" else None


def expected_result_page(
    reference: ReferenceIndex, hits: list[tuple], *columns: str, k: int = 10
) -> list[tuple]:
    return [
        (rank, doc_id, *(reference.documents[doc_id][name] for name in columns), score)
        for rank, (doc_id, score) in enumerate(hits[:k], 1)
    ]


def expected_category_stats(reference: ReferenceIndex, query: str) -> list[tuple]:
    prices_by_category = defaultdict(list)
    for doc_id, _ in reference.ranked(query):
        prices_by_category[reference.documents[doc_id]["category"]].append(
            reference.documents[doc_id]["price"]
        )
    return [
        (category, len(prices), float(sum(prices)) / len(prices))
        for category, prices in prices_by_category.items()
    ]


def test_strips_html(spark, data_dir, plain):
    stripped_df = search.strip_product_html(spark, data_dir)
    assert_matches_sql(stripped_df, sql.PLAIN_TEXTS, data_dir)
    actual = {row[0]: row[1:] for row in collect_rows(stripped_df)}
    assert actual == {
        doc_id: tuple(strip_html(doc[field]) for field in FIELDS)
        for doc_id, doc in plain.documents.items()
    }
    assert actual[-6] == ("GAMING laptops, gaming", "ok x")
    assert actual[-15][0] == "<b> &lt; &copy; 1 < 2 <3 x"


def test_token_positions_account_for_short_words(spark, data_dir):
    assert_matches_sql(search.tokenize_products(spark, data_dir), sql.TOKENS, data_dir)


def test_vocabulary(spark, data_dir, plain):
    tokenized_docs = [
        [word for field in FIELDS for word in tokenize(doc[field]) if len(word) > 1]
        for doc in plain.documents.values()
    ]
    term_freq = Counter(word for tokens in tokenized_docs for word in tokens)
    doc_freq = Counter(word for tokens in tokenized_docs for word in set(tokens))
    assert_rows_equal(
        search.stem_vocabulary(spark, data_dir),
        [(word, stem(word), doc_freq[word], term_freq[word]) for word in term_freq],
    )


def test_index_contains_all_postings_sorted_by_term(spark, built, plain):
    index_dir, postings_df = built
    assert_rows_equal(
        postings_df,
        [(*posting, *plain.counts(posting[0])) for posting in plain.postings()],
    )
    store = Store(spark, index_dir)
    assert SearchIndex(store).document_count == len(plain.documents)
    assert_files_sorted(store, "postings", lambda row: (row["term"], row["id"]))


@pytest.mark.parametrize(
    "text",
    [
        "wireless bluetooth headphones",
        "@description phones @title a phone",
        "@brand phone",
    ],
)
def test_ranked_search(spark, data_dir, plain, index, text):
    assert_rows_equal(
        search.search_ranked(spark, data_dir, text=text, k=50, index=index),
        expected_result_page(plain, plain.ranked(text), "title", k=50),
    )


def test_stored_index_search_prunes_partitions_and_pushes_down_filters(
    spark, data_dir, plain, output
):
    result_df = search.search_stored_index(spark, data_dir, output, text="игровой")
    index = SearchIndex(Store(spark, output))
    [postings_scan] = find_table_scans(
        "postings", get_query_plan(index.find(["игров"], index.documents))
    )
    [documents_scan] = find_table_scans("live_documents", get_query_plan(result_df))
    assert re.search(
        r"PartitionFilters: .*bucket.*\nPushedFilters: .*term,игров", postings_scan
    )
    assert re.search(
        r"PartitionFilters: .*bucket.*\nPushedFilters: .*In\(id", documents_scan
    )
    assert_rows_equal(
        result_df, expected_result_page(plain, plain.ranked("игровой"), "title")
    )


def test_search_without_index_scans_products_once(spark, data_dir, written_plans):
    result_df = search.search_phrase(spark, data_dir)
    assert [
        len(find_table_scans("products", plan))
        for plan in (*written_plans, get_query_plan(result_df))
    ] == [1, 0]


@pytest.mark.parametrize("text", ["noise cancelling", "phone phone phone"])
def test_phrase_search(spark, data_dir, plain, index, text):
    expected = expected_result_page(
        plain, plain.ranked(text, phrase=True), "title", k=50
    )
    assert expected
    assert_rows_equal(
        search.search_phrase(spark, data_dir, text=text, k=50, index=index), expected
    )


@pytest.mark.parametrize(
    ("text", "within"), [("portable speaker", 3), ("headphones wireless bluetooth", 1)]
)
def test_proximity_search(spark, data_dir, plain, index, text, within):
    expected = expected_result_page(
        plain, plain.ranked(text, within=within), "title", k=50
    )
    assert expected
    assert_rows_equal(
        search.search_proximity(
            spark, data_dir, text=text, within=within, k=50, index=index
        ),
        expected,
    )


def test_search_in_title(spark, data_dir, plain, index):
    expected = [
        (
            doc_id,
            plain.documents[doc_id]["title"],
            sum(
                len(plain.positions[term][doc_id]["title"])
                for term in ("game", "laptop")
            ),
        )
        for doc_id, _ in plain.ranked("@title gaming laptop")
    ]
    assert {(-5, "Laptop for Games", 2), (-6, "GAMING<br>laptops, gaming", 3)} <= set(
        expected
    )
    assert_rows_equal(search.search_in_title(spark, data_dir, index=index), expected)


def test_filters_apply_before_limit(spark, data_dir, plain, index):
    matched_docs = [plain.documents[doc_id] for doc_id, _ in plain.ranked("laptop")]
    filtered_hits = [
        (doc["id"], doc["rating"])
        for doc in matched_docs
        if 30000 <= doc["price"] <= 80000 and (doc["rating"] or 0) >= 4
    ]
    top_rated = sorted(filtered_hits, key=lambda hit: (-hit[1], hit[0]))
    assert_rows_equal(
        search.search_filtered(spark, data_dir, index=index),
        expected_result_page(plain, top_rated, "title", "price"),
    )


def test_json_filter(spark, data_dir, plain, index):
    tags = {doc_id: parse_json(doc["tags"]) for doc_id, doc in plain.documents.items()}
    black_phone_hits = [
        (doc_id, score)
        for doc_id, score in plain.ranked("phone")
        if isinstance(tags[doc_id], dict) and tags[doc_id].get("color") == "black"
    ]
    assert {doc_id for doc_id, _ in black_phone_hits if doc_id < 0} == {-11, -14}
    assert_rows_equal(
        search.search_json_filter(spark, data_dir, index=index),
        expected_result_page(plain, black_phone_hits, "title", "tags"),
    )


def test_category_statistics(spark, data_dir, plain):
    assert_rows_equal(
        search.search_category_stats(spark, data_dir),
        expected_category_stats(plain, "gaming"),
    )
    assert_rows_equal(
        search.lexeme_category_stats(spark, data_dir, text="the gaming"),
        expected_category_stats(plain, "gaming"),
    )


def test_facets_count_all_matches_regardless_of_page_size(
    spark, data_dir, plain, output
):
    hits, expected = plain.ranked("gaming"), []
    for facet in ("category", "brand"):
        counts = sorted(
            Counter(plain.documents[doc_id][facet] for doc_id, _ in hits).items(),
            key=lambda pair: (-pair[1], pair[0]),
        )
        expected += [
            (facet, value, count, rank) for rank, (value, count) in enumerate(counts, 1)
        ]
    assert_rows_equal(search.search_facets(spark, data_dir, output, k=3), expected)
    assert_rows_equal(
        [row.values() for row in stored_rows(Store(spark, output), "page")],
        expected_result_page(plain, hits, "title", "price", k=3),
    )


def test_snippets_highlight_stemmed_matches(spark, data_dir, plain, index):
    query = "wireless headphones"
    hit_fields = [
        (rank, doc_id, field)
        for rank, doc_id, _ in expected_result_page(plain, plain.ranked(query), k=50)
        for field in FIELDS
    ]
    snippets = [
        (
            rank,
            doc_id,
            field,
            plain_search.build_snippet(plain.documents[doc_id][field], query),
        )
        for rank, doc_id, field in hit_fields
    ]
    assert "b c, d e f (<b>WIRELESS</b>) g&h <b>headphone</b>'s i" in [
        row[3] for row in snippets
    ]
    assert_rows_equal(
        search.search_highlight(spark, data_dir, k=50, index=index),
        [row for row in snippets if row[3]],
    )


def test_keyword_statistics(spark, data_dir, plain, index):
    keywords = [
        (1, "wireles", "wirel"),
        (2, "headphons", "headphon"),
        (4, "игровые", "игров"),
        (5, "headphones", "headphon"),
        (6, "οδος", "οδος"),
    ]
    stats_df = search.keyword_stats(
        spark,
        data_dir,
        text="wireles headphons, a ИГРОВЫЕ headphones ΟΔΟΣ",
        index=index,
    )
    assert_rows_equal(
        stats_df, [(*keyword, *plain.counts(keyword[2])) for keyword in keywords]
    )


def test_lexeme_vectors_and_ranking(spark, data_dir, plain):
    vectors_df = search.lexeme_vectors(spark, data_dir)
    rows = vectors_df.collect()
    assert len(rows) == len(plain.documents)
    for row in rows:
        expected = defaultdict(list)
        for position, word in enumerate(
            (
                word
                for field in FIELDS
                for word in tokenize(plain.documents[row.id][field])
            ),
            1,
        ):
            if len(word) > 1 and word not in lexemes.STOP_WORDS:
                expected[stem(word)].append(position)
        assert ([tuple(lexeme) for lexeme in row.lexemes], row.lexeme_count) == (
            sorted(expected.items()),
            len(expected),
        )

    query = "wireless bluetooth headphones"
    scores = sorted(
        (
            (doc_id, plain.distance_score(doc_id, query))
            for doc_id, _ in plain.ranked(query)
        ),
        key=lambda hit: (-hit[1], hit[0]),
    )
    assert_rows_equal(
        search.lexeme_rank(spark, data_dir, k=50),
        expected_result_page(plain, scores, "title", k=50),
    )
    assert_rows_equal(
        lexemes.search_vectors(vectors_df, lexemes.parse_lexeme_query(query)).select(
            "id", "score"
        ),
        scores,
    )
    single_term_df = lexemes.search_vectors(
        vectors_df, lexemes.parse_lexeme_query("games")
    ).filter("id IN (-5, -6)")
    assert_rows_equal(
        single_term_df.select("id", "score"), [(-5, 0.060793), (-6, 0.075991)]
    )


def test_incremental_update_matches_full_rebuild(spark, data_dir, plain, output):
    rebuilt = ReferenceIndex(
        replay_changes(
            read_rows(data_dir, "products"), read_rows(data_dir, "product_changes")
        )
    )
    terms = {*plain.positions, *rebuilt.positions}
    assert_rows_equal(
        search.update_search_index(spark, data_dir, output),
        [(term, *plain.counts(term), *rebuilt.counts(term)) for term in terms],
    )
    store = Store(spark, output)
    assert SearchIndex(store).document_count == len(rebuilt.documents)
    reindexed_ids = {
        doc_id
        for doc_id, doc in rebuilt.documents.items()
        if any(
            doc[field] != plain.documents.get(doc_id, {}).get(field) for field in FIELDS
        )
    }
    assert {
        row["id"] for row in stored_rows(store, "postings") if row["revision"] > 1
    } == reindexed_ids
    result_df = search.search_ranked(
        spark, data_dir, text="gaming laptop", index=output
    )
    assert_rows_equal(
        result_df,
        expected_result_page(rebuilt, rebuilt.ranked("gaming laptop"), "title"),
    )

    with Release(spark, output) as release:
        compact_index(release)
    assert "postings_retired" not in release
    assert_rows_equal(
        explode_postings_by_field(SearchIndex(release).postings).select(
            "term", "id", "field", "tf", "positions"
        ),
        rebuilt.postings(),
    )


def test_rebuild_discards_incremental_updates(spark, data_dir, plain, output):
    search.update_search_index(spark, data_dir, output)
    search.build_search_index(spark, data_dir, output)
    result_df = search.search_ranked(spark, data_dir, text="with", k=1000, index=output)
    assert_rows_equal(
        result_df, expected_result_page(plain, plain.ranked("with"), "title", k=1000)
    )
    assert Store(spark, output).names() == [
        "document_terms",
        "live_documents",
        "postings",
        "terms",
    ]


def test_compaction_preserves_index_and_small_update_avoids_full_scans(
    spark, data_dir, output, written_plans
):
    products = replay_changes(
        read_rows(data_dir, "products"), read_rows(data_dir, "product_changes")
    )
    reference = ReferenceIndex(products)
    expected = [
        (*posting, *reference.counts(posting[0]), len(products))
        for posting in reference.postings()
    ]
    assert_rows_equal(search.compact_search_index(spark, data_dir, output), expected)
    report = stored_rows(Store(spark, output), "compaction_report")
    term_counts = {
        row["stage"]: row["row_count"] for row in report if row["table_name"] == "terms"
    }
    assert term_counts["before"] > term_counts["after"] == len(reference.positions)
    upkeep.compact_table(spark, output, table="postings")

    written_plans.clear()
    change = (10**9, None, "replace", products[0]["id"], '{"title": "Gaming Teapot"}')
    with Release(spark, output) as release:
        [compacted_dir] = {
            partition_dir.rsplit("/", 1)[0]
            for partition_dir in release.folders("postings")
        }
        update_collection(
            release, spark.createDataFrame([change], SCHEMAS["product_changes"])
        )
    plans = "\n\n".join(written_plans)
    assert compacted_dir not in plans
    for table in ("live_documents", "document_terms", "applied_changes"):
        scans = find_table_scans(table, plans)
        pruning_pattern = re.compile(
            r"PartitionFilters: .*bucket.*\nPushedFilters: .*EqualTo"
        )
        assert scans and all(map(pruning_pattern.search, scans))
    updated_reference = ReferenceIndex(
        [{**products[0], "title": "Gaming Teapot", "description": None}, *products[1:]]
    )
    assert_rows_equal(
        SearchIndex(release).terms,
        [
            (term, *updated_reference.counts(term))
            for term in updated_reference.positions
        ],
    )


def test_percolation(spark, data_dir, plain, as_if_large):
    notifications_df = search.percolate_products(spark, data_dir)
    saved_searches = read_rows(data_dir, "saved_searches")
    assert_matches_sql(notifications_df, sql.NOTIFICATIONS, data_dir)
    expected = [
        (hit["id"], doc_id, hit["user_id"], hit["channel"])
        for doc_id, doc in plain.documents.items()
        for hit in plain_search.percolate(saved_searches, doc)
    ]
    assert_rows_equal(notifications_df, expected)


def test_saved_search_ranking_matches_individual_queries(
    spark, data_dir, plain, built, as_if_large, written_plans
):
    expected = [
        (saved_search["id"], *hit)
        for saved_search in read_rows(data_dir, "saved_searches")
        for hit in expected_result_page(plain, plain.ranked(saved_search["query_text"]))
    ]
    ranked_df = search.rank_saved_searches(spark, data_dir, index=built[0])
    assert_rows_equal(ranked_df, expected)
    assert (
        sum(
            len(find_table_scans("postings", plan))
            for plan in (*written_plans, get_query_plan(ranked_df))
        )
        == 1
    )


def test_trigram_search_matches_full_scan(spark, data_dir, output):
    assert_matches_sql(
        search.customer_name_search(spark, data_dir, output),
        sql.CUSTOMERS_BY_NAME_SUBSTRING,
        data_dir,
    )
    indexed_result_df = search.customer_name_search(spark, "nowhere", index=output)
    assert_matches_sql(indexed_result_df, sql.CUSTOMERS_BY_NAME_SUBSTRING, data_dir)
    customers_df = read_table(spark, data_dir, "shop_customers")
    for query in ("ЁЖ 😀", 'SLASH\\" \r\n', "12", "", "%"):
        result_df = NAME_INDEX.search(Store(spark, output), customers_df, query)
        assert_rows_equal(
            result_df,
            [
                row.values()
                for row in read_rows(data_dir, "shop_customers")
                if query.lower() in row["customer_name"].lower()
            ],
        )


def test_json_index_matching_is_type_sensitive(spark, data_dir, output):
    result_df = search.json_containment_search(spark, data_dir, output)
    assert_matches_sql(result_df, sql.PRODUCTS_WITH_FRAGMENT, data_dir)
    assert_rows_equal(
        search.json_containment_search(spark, "nowhere", index=output),
        collect_rows(result_df),
    )
    products_df = read_table(spark, data_dir, "products").filter("id < 0")
    for fragment, expected_ids in [
        ({"warranty_months": 12.0}, {-5, -6}),
        ({"warranty_months": "12"}, {-7}),
        ({"warranty_months": None, "color": "black"}, {-14}),
        ({"case": {"color": "black", "warranty_months": 12}}, {-9}),
    ]:
        assert {
            row.id
            for row in TAG_INDEX.search(
                Store(spark, output), products_df, fragment
            ).collect()
        } == expected_ids
