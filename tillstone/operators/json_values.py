"""Strict JSON parsing that preserves value types and numeric precision.

Spark's parsers round numbers to doubles and return the same string for 12 and "12". To avoid this, every
string and number is rewritten as a tagged string before parsing: "abc" becomes ":abc" and 12 becomes
"12:". Values are returned as JSON text. Helpers that do not take a DataFrame accept and return SQL strings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.functions.sqltext import identifier, let, literal
from tillstone.operators.relational import with_column_evaluated_once

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?+\d++)?+"
_NON_TOKEN_CHAR = r'[^-"\d]'
# Tagging stops at the first malformed token or number used as a key, so the parser then rejects the input.
_NEXT_TOKEN = rf'\G({_NON_TOKEN_CHAR}*+)(?:"({_STRING_BODY})"|({_NUMBER})(?!\s*+:))'
_TAGGED_TOKEN = rf'"([^":]++):"|("):({_STRING_BODY}")'

_STRICT_PARSE_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def valid_json(text: str) -> str:
    """Return the text if it is exactly one JSON value, otherwise null.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an
    array with its own hash as a sentinel, and is valid only if that hash is parsed as the second element.
    """
    elements = f"from_json('[' || {_tag_tokens(text)} || ',' || xxhash64({text}) || ']', 'array<string>', {_STRICT_PARSE_OPTIONS})"
    return f"if(get({elements}, 1) = string(xxhash64({text})), {text}, NULL)"


def json_members(text: str) -> str:
    """Parse a JSON object into a map of its top-level members, or null for any other input.

    Duplicate keys keep their last value.
    """
    parsed = f"from_json({_tag_tokens(valid_json(text))}, 'map<string, string>')"
    value = let(
        "value", "values[array_position(keys, key) - 1]", _restore_json("value")
    )
    entries = f"transform(array_distinct(keys), key -> struct(substr(key, 2), {value}))"
    reversed_entries = let(
        "keys",
        "reverse(map_keys(object))",
        let("values", "reverse(map_values(object))", entries),
    )
    return f"map_from_entries({let('object', parsed, reversed_entries)})"


def with_json_members(df: DataFrame, column: str, output_column: str) -> DataFrame:
    """Add the `json_members` map of a column, parsed only once regardless of how often it is referenced."""
    return with_column_evaluated_once(
        df, output_column, F.expr(json_members(identifier(column)))
    )


def json_at(text: str, *keys: str) -> str:
    """Extract the value at a key path from valid JSON. Returns null if it is missing or JSON null."""
    fields = [identifier(f":{key}") for key in keys]
    schema = (
        "".join(f"struct<{field}: " for field in fields) + "string" + ">" * len(fields)
    )
    parsed = f"from_json({_tag_tokens(text)}, {literal(schema)}).{'.'.join(fields)}"
    return let("value", parsed, f"if(value IS NULL, NULL, {_restore_json('value')})")


def json_string(value: str) -> str:
    """Decode a JSON string. Returns null for any other JSON type."""
    return f"""if(startswith({value}, '"'), get_json_object('[' || {value} || ']', '$[0]'), NULL)"""


def canonical_json(value: str) -> str:
    """Normalise JSON so that equal values have equal text: keys are sorted, and 12, 12.0 and 1.2e1 become 12e0."""
    sorted_json = f"coalesce({_untag_tokens(f'to_json(try_parse_json({_tag_tokens(value)}))')}, {value})"
    tokens = f"regexp_extract_all({sorted_json}, {literal(f'"{_STRING_BODY}"|{_NUMBER}|{_NON_TOKEN_CHAR}++')}, 0)"
    canonical_token = f"if(piece RLIKE '^[-0-9]', {canonical_number('piece')}, piece)"
    return f"array_join(transform({tokens}, piece -> {canonical_token}), '')"


def canonical_number(number: str) -> str:
    """Normalise a JSON number to its significant digits and a base-10 exponent, or to 0 if it is zero."""
    integer_part, fraction_part, exponent_part = (
        f"regexp_extract({number}, {literal(pattern)})"
        for pattern in (r"(\d+)", r"\.(\d+)", r"[eE](.+)")
    )
    digits = f"trim(LEADING '0' FROM {integer_part} || {fraction_part})"
    significand = "trim(TRAILING '0' FROM digits)"
    parsed_exponent = (
        f"try_cast(coalesce(nullif({exponent_part}, ''), '0') AS decimal(30,0))"
    )
    exponent = f"{parsed_exponent} - length({fraction_part}) + length(digits) - length({significand})"
    formatted = f"if(startswith({number}, '-'), '-', '') || {significand} || 'e' || ({exponent})"
    return let(
        "digits", digits, f"if(digits = '', '0', coalesce({formatted}, {number}))"
    )


def _tag_tokens(text: str) -> str:
    return f"""regexp_replace({text}, {literal(_NEXT_TOKEN)}, '$1"$3:$2"')"""


def _untag_tokens(text: str) -> str:
    return f"regexp_replace({text}, {literal(_TAGGED_TOKEN)}, '$1$2$3')"


def _restore_json(parsed: str) -> str:
    """Convert a tagged value that Spark parsed as a string back to JSON text."""
    return f"""CASE
        WHEN {parsed} IS NULL THEN 'null'
        WHEN startswith({parsed}, ':') THEN to_json(CAST(substr({parsed}, 2) AS variant))
        WHEN endswith({parsed}, ':') THEN substring_index({parsed}, ':', 1)
        ELSE {_untag_tokens(parsed)} END"""
