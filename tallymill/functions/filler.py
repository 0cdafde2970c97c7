"""The filler text format: each run of n words is followed by the filler token ``"g" + "e" * n + "k"``.

``one two three`` may be encoded as ``one two geek three``. Decoding is deliberately naive: it removes
the pattern wherever it follows a space, so it is lossy for text that already contains a filler.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.text import is_full_match

# Run length bounds and filler token pattern defined by the format.
MIN_RUN_LENGTH = 2
MAX_RUN_LENGTH = 256
FILLER_PATTERN = "ge{2,256}k"


def strip_fillers(encoded_text: Column) -> Column:
    """Remove every filler and its preceding space in a single left-to-right pass."""
    return F.regexp_replace(encoded_text, f" {FILLER_PATTERN}", "")


def count_fillers(encoded_text: Column) -> Column:
    """Count the fillers that ``strip_fillers`` removes."""
    return F.regexp_count(encoded_text, F.lit(f" {FILLER_PATTERN}")).cast("bigint")


def generate_run_boundaries(word_count: Column, line_seed: Column) -> Column:
    """Split a line into pseudorandom runs. Returns 0 followed by each run's end offset in words.

    Run lengths come from a hash of ``line_seed`` and the offset, so task retries are deterministic.
    """

    def add_run(boundaries: Column, _step: Column) -> Column:
        offset = F.element_at(boundaries, -1)
        remaining = word_count - offset
        num_choices = F.greatest(
            F.least(remaining, F.lit(MAX_RUN_LENGTH)) - MIN_RUN_LENGTH, F.lit(1)
        )
        length = MIN_RUN_LENGTH + F.pmod(
            F.xxhash64(line_seed, offset), num_choices
        ).cast("int")
        return F.when(remaining < MIN_RUN_LENGTH, boundaries).otherwise(
            F.concat(boundaries, F.array(offset + length))
        )

    max_runs = (word_count / MIN_RUN_LENGTH).cast("int")
    return F.aggregate(
        F.array_repeat(F.lit(0), max_runs),
        F.array(F.lit(0)).cast("array<int>"),
        add_run,
    )


def insert_fillers(words: Column, run_boundaries: Column) -> Column:
    """Join ``words`` with a filler after each run; a single remaining word is appended without a filler."""

    def encode_run(start: Column, index: Column) -> Column:
        length = F.get(run_boundaries, index + 1) - start
        run_text = F.array_join(F.slice(words, start + 1, length), " ")
        encoded_run = F.concat(
            run_text, F.lit(" g"), F.repeat(F.lit("e"), length), F.lit("k ")
        )
        return F.coalesce(encoded_run, F.get(words, start))

    return F.array_join(F.transform(run_boundaries, encode_run), "")


def find_markers(tokens: Column) -> Column:
    """Return (position, run length) for each token after the first that fully matches the filler pattern."""

    def parse_marker(token: Column, position: Column) -> Column:
        is_marker = (
            (position > 0)
            & token.startswith("gee")
            & is_full_match(token, FILLER_PATTERN)
        )
        return F.when(
            is_marker,
            F.struct(position.alias("position"), (F.length(token) - 2).alias("run")),
        )

    return F.array_compact(F.transform(tokens, parse_marker))


def has_valid_marker_counts(markers: Column, token_count: Column) -> Column:
    """Check that each marker matches the preceding run's length and at most one token follows the last marker."""

    def run_start(marker_idx: Column) -> Column:
        return F.coalesce(F.get(markers, marker_idx - 1)["position"] + 1, F.lit(0))

    invalid_markers = F.filter(
        markers,
        lambda marker, idx: marker["run"] != marker["position"] - run_start(idx),
    )
    return (F.size(invalid_markers) == 0) & (
        token_count - run_start(F.size(markers)) <= 1
    )
