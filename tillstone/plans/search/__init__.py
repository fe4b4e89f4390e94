"""Product and customer search: indexing, queries and saved searches."""

from tillstone.plans.search.indexing import (
    build_search_index,
    compact_search_index,
    lexeme_vectors,
    stem_vocabulary,
    strip_product_html,
    tokenize_products,
    update_search_index,
)
from tillstone.plans.search.lookups import customer_name_search, json_containment_search
from tillstone.plans.search.searches import (
    keyword_stats,
    lexeme_category_stats,
    lexeme_rank,
    search_category_stats,
    search_facets,
    search_filtered,
    search_highlight,
    search_in_title,
    search_json_filter,
    search_phrase,
    search_proximity,
    search_ranked,
    search_stored_index,
)
from tillstone.plans.search.subscriptions import percolate_products, rank_saved_searches

__all__ = [
    "build_search_index",
    "compact_search_index",
    "customer_name_search",
    "json_containment_search",
    "keyword_stats",
    "lexeme_category_stats",
    "lexeme_rank",
    "lexeme_vectors",
    "percolate_products",
    "rank_saved_searches",
    "search_category_stats",
    "search_facets",
    "search_filtered",
    "search_highlight",
    "search_in_title",
    "search_json_filter",
    "search_phrase",
    "search_proximity",
    "search_ranked",
    "search_stored_index",
    "stem_vocabulary",
    "strip_product_html",
    "tokenize_products",
    "update_search_index",
]
