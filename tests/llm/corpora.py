"""Small test corpora. All texts, names, numbers and credentials in these tests are synthetic."""

import hashlib
import random
import re
import string
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.session import create_local_df
from tests.support import sample_dir

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row_id count size start end key range content spans kept keep_id length ids bytes edges cell tile".split()

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that test name collisions and quoting."""
    extra_columns = dict.fromkeys([*CONFLICTING_COLUMNS, "odd.name"], F.lit("extra"))
    return (
        create_local_df(spark, rows, schema).withColumns(extra_columns).repartition(3)
    )


def read_sample_rows(name: str, *columns: str, scale: str = "sf0.001") -> list[tuple]:
    arrow_table = pq.read_table(
        f"{sample_dir(scale)}/{name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def random_words(
    rng: random.Random, count: int, letters: str = string.ascii_lowercase
) -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edited_words = list(words)
    for i in rng.sample(range(len(edited_words)), num_edits):
        (edited_words[i],) = random_words(rng, 1)
    return edited_words


def summarize_spans(spans: list[tuple[str, int, int]], kinds: tuple[str, ...]) -> tuple:
    """Return the per-kind counts and digest expected in a span report for these spans."""
    sorted_spans = sorted(spans, key=lambda span: (span[1], kinds.index(span[0])))
    counts = (sum(span[0] == kind for span in spans) for kind in kinds)
    return *counts, sha256(
        ",".join(f"{kind}:{start}:{end}" for kind, start, end in sorted_spans)
    )
