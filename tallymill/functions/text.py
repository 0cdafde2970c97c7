"""Column expressions for tokenizing and matching text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pieces(line: Column) -> Column:
    """Split on every space and drop trailing empty tokens. A blank line yields an empty array."""
    trimmed = F.rtrim(line)
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ")
    )


def tokenize_for_index(line: Column) -> Column:
    """Tokenize a line for the inverted index. Like ``pieces``, but an empty line yields one empty token."""
    return F.when(line == "", F.array(F.lit(""))).otherwise(pieces(line))


def tokenize_for_search(line: Column) -> Column:
    """Split a line on spaces into searchable terms, dropping empty tokens."""
    return F.array_remove(F.split(line, " "), "")


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this does not allow a trailing line break."""
    return text.rlike(rf"\A(?:{pattern})\z")


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so that it is evaluated once per row.

    Spark inlines a projected expression into every filter that uses it, but it never pushes a
    filter down through the generator that produced its input.
    """
    return F.explode(F.array(expr))
