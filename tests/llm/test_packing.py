import os
import struct
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from tallymill.llm import packing, queries
from tests.llm.corpora import read_sample_rows, table
from tests.support import sample_dir

EDGE_CASE_ROWS = [
    *[
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "no id"),
        (4, "twice"),
        (4, "twice"),
        (5, "word " * 9000 + "x" * 3000),
    ],
    (6, "ΟΔΟΣ  İ é ́a b\x1cc\x0bd\x85e it 's <|endoftext|>x 😀 12,5."),
]


def expected_chunks(rows, tokenizer_file, max_length):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        start = 0
        num_full_chunks, remainder = divmod(len(token_ids), max_length)
        for length in [max_length] * num_full_chunks + [
            1 << bit for bit in reversed(range(13)) if remainder >> bit & 1
        ]:
            yield doc_id, start, length, len(token_ids), struct.pack(
                f"<{length}I", *token_ids[start : start + length]
            )
            start += length


def assert_sequence_numbering(sequences):
    sorted_rows = sorted(sequences, key=lambda row: row.sequence_id)
    assert [(row.sequence_id, row.offset) for row in sorted_rows] == [
        (i, 0) for i in range(len(sorted_rows))
    ]
    assert [row.length for row in sorted_rows] == sorted(
        (row.length for row in sorted_rows), reverse=True
    )


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunk_token_ids_match_tokenizer(spark, large_data_plans, vocabulary):
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    sequences = packing.bucket_sequences(
        packing.decompose(table(spark, EDGE_CASE_ROWS), tokenizer_file, 2, 256)
    ).collect()
    actual = Counter((*row[:4], bytes(row.ids)) for row in sequences)
    assert actual == Counter(expected_chunks(EDGE_CASE_ROWS, tokenizer_file, 256))
    assert_sequence_numbering(sequences)


def test_report_matches_tokenizer(spark):
    report = queries.packed_pieces(spark, sample_dir("sf0.001")).collect()
    chunks = expected_chunks(
        read_sample_rows("documents", "doc_id", "text"), queries.tokenizer_file(), 4096
    )
    expected = [
        (doc_id, start, length, zlib.crc32(ids), num_tokens)
        for doc_id, start, length, num_tokens, ids in chunks
    ]
    assert sorted(row[:5] for row in report) == sorted(expected)
    assert_sequence_numbering(report)


def test_empty_input_returns_no_rows(spark):
    assert packing.bucket_sequences(
        packing.decompose(table(spark, []), queries.tokenizer_file(), 2)
    ).isEmpty()


def test_max_length_must_be_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        packing.decompose(table(spark, []), queries.tokenizer_file(), 2, 1000)
