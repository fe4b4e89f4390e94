"""Helpers for safely building Spark SQL strings, for expressions that read better as SQL than as method chains."""

from collections.abc import Iterable


def identifier(name: str) -> str:
    """Quote and escape a column name."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str | None) -> str:
    """Return an escaped SQL string literal, or a typed NULL for None."""
    if text is None:
        return "CAST(NULL AS STRING)"
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def array_literal(values: Iterable[str]) -> str:
    """Return SQL for an array of string literals."""
    return f"CAST(array({', '.join(map(literal, values))}) AS array<string>)"


def let(name: str, value: str, body: str) -> str:
    """Return SQL that binds `value` to `name` in `body`, evaluating it once however often it is referenced."""
    return f"transform(array({value}), {name} -> {body})[0]"
