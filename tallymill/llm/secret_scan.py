"""Secret detection in source code and configuration, using fixed patterns and assignment target names.

A lexer parses each assignment into a name and its literals or references. Constants are tracked
through references and concatenation, so ``a = "hunter22"`` is reported once ``db_password = a`` or
``DB_PASSWORD=${a}`` uses it, as are short fragments that are concatenated into a secret. A literal's
score is the sensitivity of the name it flows into, multiplied by how much it looks like a real secret.
"""

import heapq
import math
import re
from collections import Counter
from collections.abc import Container, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tallymill.llm.batches import map_slices
from tallymill.llm.corpus import texts

KINDS = ("assign", "access", "hex")
LITERAL = "literal"

_FINDINGS_SCHEMA = "doc_id bigint, spans array<struct<start: bigint, end: bigint, kind: string, score: double, name: string>>"

_SECRET_ASSIGNMENT = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_KEY_FORMATS = {
    "access": re.compile("AKIA[A-Z0-9]{16,}"),
    "hex": re.compile("[0-9a-f]{24,}"),
}
_MIN_LENGTH = 6

# The assignment operators :=, =>, = and :, excluding comparisons, scope operators and URLs.
_OPERATOR = re.compile(r"[:=](?<![:=!<>][:=])(?:(?<=:)=|(?<==)>|(?![:=]|//))")
# Matched backwards from an operator: an array size or a key's closing quote and bracket, then the name.
_NAME_REVERSED = re.compile(r"""[ \t]*+(?:\][0-9]*+\[|\]?["']?)([\w.$-]++)""")
_TYPE_ANNOTATION = re.compile(r"[ \t]*+[A-Za-z&][\w.\[\]<>?]*+[ \t]++=(?!=)")
# Declarations where the name is not directly followed by an assignment operator.
_DECLARATION = re.compile(
    r"""(?<![\w-])(?:
        (?:\#define|ENV|setenv)[ \t]++(\w++)[ \t]                   # a directive
        | (?:var|const)[ \t]++(\w++)[ \t]++[\w.\[\]]++[ \t]*+=(?!=)  # a name before its type
        | --(\w[\w-]*+)[ \t]++(?!-)                                 # a command's option
    )
    | <([\w.-]++)>(?=[^<\s]++</)                                    # an XML element
    """,
    re.VERBOSE,
)
_OPERAND = re.compile(
    r"""[ \t]*+(?:
        [rbuf]{0,2}(?P<fence>"{3}|'{3})(?P<block>(?s:.*?))(?P=fence)
        | [rbuf]{0,2}(?P<quote>["'`])(?P<quoted>(?:\\.|(?!(?P=quote))[^\\\n])*+)(?P=quote)
        | (?P<bare>(?:\$\{[\w.-]++\}|(?!</)[^\s"'`,;&(){}\[\]:=])++=*+)(?![(\[{])
    )(?P<more>[ \t]*+\+)?""",
    re.VERBOSE,
)
_INTERPOLATION = re.compile(r"\$(?:\{([\w.-]++)\}|(\w++))")

_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Keywords that mark a name as sensitive, with their weights.
_SENSITIVE_NAMES = (
    (re.compile(r"(password|passwd|passphrase|secret)\b|\b(pwd|pass)\b"), 1.0),
    (
        re.compile(
            r"\b(token|credentials?|(api|access|private|signing|encryption|master|license) ?key)\b"
        ),
        0.9,
    ),
    (re.compile(r"\b(auth|authorization|bearer|dsn|connection string)\b"), 0.7),
)
# Name suffixes that indicate metadata about a secret rather than the secret itself.
_NON_SENSITIVE_NAME = re.compile(
    r"\b(file|path|dir|url|name|id|type|length|count|size|field|label|prompt|hint|env|ttl)$"
)
_PLACEHOLDER = re.compile(
    r"(?i)\$\w+|\$?\{.*\}|<.*>|%.*[%s]|[x*.#_-]+|change_?me|(your|example|dummy)[\w -]*"
)


class _Operand(NamedTuple):
    start: int
    end: int
    value: str  # the operand's text with references removed
    quoted: bool
    references: list[str]


def find_secrets(documents: DataFrame, min_score: float = 0.6) -> DataFrame:
    """Return ``doc_id`` and ``spans`` per row, an array of ``start``, ``end``, ``kind``, ``score`` and ``name``.

    Spans are sorted and use end-exclusive code point offsets. The fixed patterns score 1 and find leftmost,
    non-overlapping matches per kind: ``assign`` is a password, secret, token or API key with a
    value of six or more characters, ``access`` an access key id, ``hex`` 24 or more lower-case hex digits.
    The lexer adds each ``literal`` that scores at least ``min_score``, with the most sensitive ``name`` it
    flows into. Ties go to the lexicographically last name.

    A null or empty text has no spans. Each input row produces one output row, even if its id is null or
    duplicated. Other columns are ignored, and empty input gives empty output. No shuffle is required.
    """

    def scan_batch(batch: pa.RecordBatch) -> Sequence:
        spans_by_row = (
            [*_find_pattern_spans(text), *_find_literal_spans(text, min_score)]
            for text in batch["text"].to_pylist()
        )
        return batch["doc_id"], list(map(sorted, spans_by_row))

    return map_slices(texts(documents), scan_batch, _FINDINGS_SCHEMA)


def _find_pattern_spans(text: str) -> Iterator[tuple]:
    if "=" in text or ":" in text:
        assignments = (
            match
            for match in _SECRET_ASSIGNMENT.finditer(text)
            if len(match[2]) >= _MIN_LENGTH
        )
        yield from ((*match.span(), "assign", 1.0, match[1]) for match in assignments)
    for kind, pattern in _KEY_FORMATS.items():
        yield from (
            (*match.span(), kind, 1.0, None) for match in pattern.finditer(text)
        )


def _find_literal_spans(text: str, min_score: float) -> Iterator[tuple]:
    """Yield spans of likely secret literals, propagating each name's sensitivity back to the definitions it uses."""
    propagated: dict[str, tuple[float, str]] = {}
    for name, operands, length in reversed(list(_parse_assignments(text))):
        name_sensitivity = (
            _score_name_sensitivity(name) if length >= _MIN_LENGTH else 0.0
        )
        sensitivity, target = max(
            (name_sensitivity, name), propagated.pop(name, (0.0, ""))
        )
        for operand in operands if sensitivity else ():
            for reference in operand.references:
                propagated[reference] = max(
                    (sensitivity, target), propagated.get(reference, (0.0, ""))
                )
            if (score := sensitivity * _score_literal(operand)) >= min_score:
                yield operand.start, operand.end, LITERAL, score, target


def _parse_assignments(text: str) -> Iterator[tuple[str, list[_Operand], int]]:
    """Yield each assignment's name, concatenated operands, and value length capped at ``_MIN_LENGTH``."""
    lengths: dict[str, int] = {}
    declarations = (
        (match.end(), match[match.lastindex]) for match in _DECLARATION.finditer(text)
    )
    for position, name in heapq.merge(_find_assignment_targets(text), declarations):
        operands = list(_parse_operands(text, position, lengths))
        length = sum(
            len(operand.value) + sum(map(lengths.get, operand.references))
            for operand in operands
        )
        lengths[name] = min(length, _MIN_LENGTH)
        yield name, operands, lengths[name]


def _find_assignment_targets(text: str) -> Iterator[tuple[int, str]]:
    """Yield the start offset of each assigned value and the name it is assigned to."""
    reversed_text = text[::-1]
    for operator in _OPERATOR.finditer(text):
        if name_match := _NAME_REVERSED.match(
            reversed_text, len(text) - operator.start()
        ):
            annotation = (
                _TYPE_ANNOTATION.match(text, operator.end())
                if operator[0] == ":"
                else None
            )
            yield (annotation or operator).end(), name_match[1][::-1].lstrip("-")


def _parse_operands(
    text: str, position: int, defined_names: Container[str]
) -> Iterator[_Operand]:
    """Parse operands concatenated with ``+``. A bare word, ``$name`` or ``${name}`` is a reference if it is defined."""
    while match := _OPERAND.match(text, position):
        group_name = (
            "block" if match["fence"] else "quoted" if match["quote"] else "bare"
        )
        value = match[group_name]
        if group_name == "bare" and value in defined_names:
            value, references = "", [value]
        else:
            references = [
                name
                for ref in _INTERPOLATION.finditer(value)
                if (name := ref[ref.lastindex]) in defined_names
            ]
            value = _INTERPOLATION.sub("", value) if references else value
        yield _Operand(*match.span(group_name), value, group_name != "bare", references)
        if not match["more"]:
            break
        position = match.end()


def _score_name_sensitivity(name: str) -> float:
    words = " ".join(_NAME_PART.findall(name)).lower()
    if _NON_SENSITIVE_NAME.search(words):
        return 0.0
    return next(
        (weight for pattern, weight in _SENSITIVE_NAMES if pattern.search(words)), 0.0
    )


def _score_literal(literal: _Operand) -> float:
    """Score a literal by its entropy, penalising unquoted alphabetic words as likely prose or unknown variables."""
    value = literal.value
    if len(value) < (1 if literal.quoted else _MIN_LENGTH) or _PLACEHOLDER.fullmatch(
        value
    ):
        return 0.0
    entropy = -sum(
        count * math.log2(count / len(value)) for count in Counter(value).values()
    ) / len(value)
    is_bare_word = not literal.quoted and re.sub(r"[._!?-]", "", value).isalpha()
    return (0.5 if is_bare_word else 1.0) * min(1.0, 0.5 + entropy / 8)
