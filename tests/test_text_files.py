"""Tests for reading and writing plain and filler-encoded text files."""

import gzip
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallymill.jobs.filler_table import FillerTable
from tallymill.operators.filler import decode_lines, encode_lines
from tallymill.queries.text import filler_text_write
from tallymill.session import override_conf
from tallymill.sources import filler_files, text_files
from tallymill.sources.folders import Location
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    make_dataset,
    connect_duckdb,
    read_tree,
    stop,
    write_lines,
)


def make_lines_df(spark, texts):
    return make_dataset(
        spark, "text_lines", [(i // 100, i, text) for i, text in enumerate(texts)]
    )


def is_encoding_of(encoded, words):
    """Return whether some sequence of valid run lengths encodes ``words`` as ``encoded``."""
    if len(words) < 2:
        return encoded == "".join(words)
    for run_length in range(2, max(2, min(256, len(words)) - 1) + 1):
        prefix = f"{' '.join(words[:run_length])} g{'e' * run_length}k "
        if encoded.startswith(prefix) and is_encoding_of(
            encoded[len(prefix) :], words[run_length:]
        ):
            return True
    return False


def test_line_numbers_are_consecutive_across_file_splits(
    spark, large_data_plans, tmp_path
):
    texts = [f"line {i}" * (i % 7) for i in range(600)]
    write_lines(tmp_path / "7.txt", texts)
    (tmp_path / "8.txt.gz").write_bytes(gzip.compress(b"first\r\nlast"))
    with override_conf(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = text_files.read_numbered_lines(spark, str(tmp_path))
    assert_rows_equal(
        lines_df.select(text_files.file_id(F.col("file_path")), "line_no", "line"),
        [
            *((7, line_no, text) for line_no, text in enumerate(texts, start=1)),
            (8, 1, "first"),
            (8, 2, "last"),
        ],
    )


def test_decoding_is_single_pass_substring_removal(spark):
    cases = {
        "one two geek three": ("one two three", 1),
        "a geeky": ("ay", 1),
        "a g geekeek": ("a geek", 1),
        "geek a\tgeek GEEK gek": ("geek a\tgeek GEEK gek", 0),
        f"é 😀 g{'e' * 256}k ": ("é 😀 ", 1),
        f"a g{'e' * 257}k": (f"a g{'e' * 257}k", 0),
    }
    encoded_df = make_dataset(
        spark, "filler_lines", [(0, i, text) for i, text in enumerate(cases)]
    )
    assert_rows_equal(
        decode_lines(encoded_df),
        [(0, i, *decoded) for i, decoded in enumerate(cases.values())],
    )


def test_written_lines_are_valid_filler_encodings(spark, data_dir):
    texts = {
        row[:2]: row[2].rstrip(" ")
        for row in connect_duckdb(data_dir).sql("FROM text_lines").fetchall()
    }
    encoded_rows = filler_text_write(spark, data_dir).collect()
    assert sorted(row[:2] for row in encoded_rows) == sorted(texts)
    for row in encoded_rows:
        words = texts[row[:2]].split(" ") if texts[row[:2]] else []
        assert row.word_count == len(words)
        assert is_encoding_of(row.stored_text, words)


@pytest.mark.parametrize(("word_count", "longest"), [(3, 2), (10, 9), (300, 255)])
def test_run_lengths_are_uniformly_distributed(spark, word_count, longest):
    encoded_rows = encode_lines(
        make_lines_df(spark, ["w " * word_count] * 6000), seed=1
    ).collect()
    histogram = Counter(
        len(re.search("g(e+)k", row.stored_text)[1]) for row in encoded_rows
    )
    assert set(histogram) == set(range(2, longest + 1))
    expected = len(encoded_rows) / len(histogram)
    assert (
        sum((count - expected) ** 2 / expected for count in histogram.values())
        < 1.3 * len(histogram) + 20
    )


def test_encoding_depends_on_seed_but_not_partitioning(spark):
    lines_df = make_lines_df(spark, ["w " * 40] * 50)
    encoded_rows = encode_lines(lines_df.coalesce(1), seed=1).collect()
    assert_rows_equal(encode_lines(lines_df.repartition(7), seed=1), encoded_rows)
    assert set(encode_lines(lines_df, seed=2).collect()) != set(encoded_rows)


def test_gzip_output_preserves_line_order_and_is_readable_as_view(
    spark, large_data_plans, tmp_path
):
    texts = [f"line é😀 {i}" for i in range(250)]
    path = str(tmp_path / "stored")
    filler_files.write_filler_text(
        make_lines_df(spark, texts).repartition(5), path, seed=1, compression="gzip"
    )

    files = sorted((tmp_path / "stored").glob("part-*.gz"))
    assert len(files) > 1
    encoded_text = b"".join(
        gzip.decompress(file.read_bytes()) for file in files
    ).decode()
    assert encoded_text.splitlines() == [f"line é😀 geek {i}" for i in range(250)]
    filler_files.create_filler_view(spark, "decoded", path)
    assert_rows_equal(
        spark.sql("SELECT line_text, filler_count FROM decoded"),
        [(text, 1) for text in texts],
    )


def test_interrupted_or_replayed_batch_adds_no_duplicates(spark, tmp_path, monkeypatch):
    table = FillerTable(spark, str(tmp_path / "table"))
    table.append_stored(
        make_dataset(spark, "filler_lines", [(7, 1, "one two geek three")]), 1
    )
    before = read_tree(tmp_path / "table")
    write_lines(tmp_path / "texts/7.txt", ["a b c", ""])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Location, "move_to", stop)
        table.append_folder(str(tmp_path / "texts"), 2)
    assert [table.append_folder(str(tmp_path / "texts"), 2) for _ in range(2)] == [
        True,
        False,
    ]

    assert_rows_equal(
        table.read(),
        [(1, 7, 1, "one two three", 1), (2, 7, 1, "a b c", 1), (2, 7, 2, "", 0)],
    )
    assert before.items() <= read_tree(tmp_path / "table").items()
