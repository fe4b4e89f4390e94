"""HTML stripping and tokenization.

The helpers take and return Spark SQL expression strings so they can be used inside SQL lambda functions.
"""

from tillstone.functions.sqltext import literal

# Letters, numbers and the underscore. Listing ASCII first avoids a Unicode lookup for most characters.
WORD_CHARACTERS = r"a-z0-9_\p{L}\p{N}"
MIN_WORD_LENGTH = 2

# Matches, in order of precedence: a comment, a script or style element with its content, any other tag.
_MARKUP_PATTERN = (
    r"(?is)<(?:!--.*?-->|(script|style)(?=[\s/>]).*?</\1\s*>|[a-z/!][^>]*+>)"
)

# Opening pattern -> closing pattern for comments, scripts and styles.
_CLOSING_PATTERNS = {
    "<!-(?=-)": "-->",
    "<script": r"</script\s*>",
    "<style": r"</style\s*>",
}
# Up to this size, failed scans for closing delimiters are cheaper than the preprocessing that avoids them.
_SHORT_HTML_BYTES = 1024

# HTML entities to decode. The ampersand comes last to prevent double decoding.
_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&nbsp;": " ",
    "&amp;": "&",
}

_EXTRA_WHITESPACE_PATTERN = r"[ \t\r\n]{2,}|[\t\r\n]"


def strip_markup(html: str) -> str:
    """Replace each comment, script, style and tag with a space, and decode common HTML entities."""
    single_pass_sql = f"regexp_replace({html}, {literal(_MARKUP_PATTERN)}, ' ')"
    text = f"if(octet_length({html}) <= {_SHORT_HTML_BYTES}, {single_pass_sql}, {_strip_markup_linear(html)})"
    for entity, character in _ENTITIES.items():
        text = f"replace({text}, {literal(entity)}, {literal(character)})"
    return text


def _strip_markup_linear(html: str) -> str:
    """Strip markup in linear time by neutralizing unclosed openers, which make the regex scan to the end of the input.

    Text after the last `>` contains no markup and is passed through. A comment, script or style that opens
    after its last closing delimiter gets an extra letter inserted so that it matches as an ordinary tag.
    """
    tail = f"substring_index({html}, '>', -1)"
    head = f"left({html}, length({html}) - length({tail}))"
    for open_pattern, close_pattern in _CLOSING_PATTERNS.items():
        unclosed_pattern = (
            rf"(?is)(?:\A(?:.*{close_pattern})?+|\G(?!\A)).*?{open_pattern}"
        )
        head = f"regexp_replace({head}, {literal(unclosed_pattern)}, '$0x')"
    return f"regexp_replace({head}, {literal(_MARKUP_PATTERN)}, ' ') || {tail}"


def html_to_text(html: str) -> str:
    """Convert an HTML fragment to single-line plain text with collapsed whitespace. Nulls are preserved."""
    return f"trim(regexp_replace({strip_markup(html)}, {literal(_EXTRA_WHITESPACE_PATTERN)}, ' '))"


def words(text: str) -> str:
    """Tokenize plain text into lowercase words in order, including short ones. Null yields an empty array."""
    return f"regexp_extract_all(lower(coalesce({text}, '')), {literal(f'[{WORD_CHARACTERS}]+')}, 0)"


def html_words(html: str) -> str:
    """Strip markup from an HTML fragment and tokenize it with `words`."""
    return words(strip_markup(html))


def is_searchable(word: str) -> str:
    """Check whether a word is long enough to be indexed. Shorter words still occupy a token position."""
    return f"length({word}) >= {MIN_WORD_LENGTH}"


def trigrams(text: str) -> str:
    """Extract the distinct character trigrams of a string."""
    return f"array_distinct(regexp_extract_all({text}, '(?s)(?=(...)).', 1))"
