"""Quoting helpers for the parts of Spark SQL statements that cannot be parameterized."""

import re
from collections.abc import Mapping

_IDENTIFIER_PART_PATTERN = r"(\w+|`([^`]|``)+`)"


def quote_identifier(name: str) -> str:
    """Quote one part of an identifier."""
    return "`" + name.replace("`", "``") + "`"


def validate_table_name(name: str) -> str:
    """Return an optionally qualified table name for use in SQL, raising ``ValueError`` if it is invalid."""
    if not re.fullmatch(
        rf"{_IDENTIFIER_PART_PATTERN}(\.{_IDENTIFIER_PART_PATTERN})*", name
    ):
        raise ValueError(f"Not a table name: {name!r}")
    return name


def quote_literal(text: str) -> str:
    """Quote a string literal. The dollar sign is escaped because Spark expands ``${...}`` in statements."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def format_options(options: Mapping[str, object]) -> str:
    """Format options or properties as a parenthesized list."""
    return (
        "("
        + ", ".join(
            f"{quote_literal(key)} = {quote_literal(str(value))}"
            for key, value in options.items()
        )
        + ")"
    )
