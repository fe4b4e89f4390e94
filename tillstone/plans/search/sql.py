"""DuckDB reference SQL for the search jobs that need no stemming, using their default parameters."""

_HTML_MARKUP_PATTERN = r"(?is)<!--.*?-->|<script[\s/>].*?</script\s*>|<style[\s/>].*?</style\s*>|<[a-z/!][^>]*>"


def _strip_html_sql(html: str) -> str:
    text = f"regexp_replace({html}, '{_HTML_MARKUP_PATTERN}', ' ', 'g')"
    for entity, character in (
        ("lt", "<"),
        ("gt", ">"),
        ("quot", '"'),
        ("#39", "''"),
        ("nbsp", " "),
        ("amp", "&"),
    ):
        text = f"replace({text}, '&{entity};', '{character}')"
    return rf"trim(regexp_replace({text}, '[ \t\r\n]+', ' ', 'g'), ' ')"


def _tokenize_sql(text: str) -> str:
    """Build SQL that splits `text` into lowercase tokens.

    DuckDB's `lower` maps one character at a time, so Unicode's two special casing rules
    (dotted capital I and final sigma) are applied explicitly.
    """
    normalized = rf"regexp_replace(replace({text}, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')"
    return rf"regexp_extract_all(lower({normalized}), '[\pL\pN_]+')"


PLAIN_TEXTS = f"SELECT id, {_strip_html_sql('title')} AS title_text, {_strip_html_sql('description')} AS description_text FROM products"

TOKENS = f"""
SELECT * FROM (
    SELECT id AS product_id, replace(name, '_text', '') AS field, generate_subscripts(words, 1)::INT AS word_no,
           unnest(words) AS word
    FROM (SELECT id, name, {_tokenize_sql("value")} AS words FROM (UNPIVOT ({PLAIN_TEXTS}) ON title_text, description_text)))
WHERE length(word) > 1"""

NOTIFICATIONS = rf"""
WITH pieces AS (
    SELECT id, unnest(list) AS piece, generate_subscripts(list, 1) AS piece_no
    FROM (SELECT id, regexp_split_to_array(query_text, '\s+') AS list FROM saved_searches)),
limited AS (
    SELECT *, last_value(if(piece LIKE '@%', piece[2:],
           NULL) IGNORE NULLS) OVER (PARTITION BY id ORDER BY piece_no) AS only_in
    FROM pieces
    QUALIFY NOT bool_or(piece LIKE '@%' AND piece NOT IN ('@title', '@description')) OVER (PARTITION BY id)),
conditions AS (
    SELECT *, row_number() OVER () AS condition_no, count(*) OVER (PARTITION BY id) AS needed
    FROM (SELECT id, only_in, unnest({_tokenize_sql("piece")}) AS word FROM limited WHERE piece NOT LIKE '@%')
    WHERE length(word) > 1)
SELECT id AS search_id, product_id, user_id, channel
FROM conditions JOIN ({TOKENS}) USING (word) JOIN saved_searches USING (id)
WHERE coalesce(only_in, field) = field
GROUP BY ALL HAVING count(DISTINCT condition_no) = any_value(needed)"""

CUSTOMERS_BY_NAME_SUBSTRING = """
SELECT customer_id, customer_name, email FROM shop_customers WHERE contains(lower(customer_name), 'customer 12')"""

PRODUCTS_WITH_FRAGMENT = """
SELECT id, title, tags FROM (SELECT *, json_extract(try_cast(tags AS JSON), '$.warranty_months') AS months
    FROM products)
WHERE json_type(months) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND try_cast(months AS DOUBLE) = 12"""
