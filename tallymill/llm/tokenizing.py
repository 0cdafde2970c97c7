"""Fast batch tokenization that encodes each distinct word only once."""

import os
from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallymill.llm.batches import Words, get_bytes_and_offsets

# About 40 MB per worker. Once the cache is full, uncached words are re-encoded in each batch.
_WORD_CACHE_SIZE = 250_000
_WORDS_PER_CALL = 256
# Latin letters followed by punctuation, except the apostrophe, which may start a separate token.
_PLAIN_WORD_PATTERN = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ɏ]+)(?P<marks>[!-&(-/:-?]*)$"
_PROBE_TEXT = " One  TWO,\n\nit's\t3 . Three?! (été) end.\r\n"


class Encoder:
    """Encodes texts as little-endian uint32 token ids, without adding special tokens.

    If a probe shows that the tokenizer drops whitespace, ignores case and splits punctuation from
    letters, texts are encoded by concatenating per-word token ids, which are cached in ``word_cache``.
    Otherwise the encoder falls back to tokenizing whole texts.
    """

    def __init__(self, tokenizer_json: str, word_cache: dict[str, bytes]):
        # Disable tokenizer parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered = word_cache
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._words_suffice = self._by_words(
            pa.array([_PROBE_TEXT])
        ) == self._one_by_one([_PROBE_TEXT])

    def encode(self, texts: pa.Array) -> list[bytes]:
        return (
            self._by_words(texts)
            if self._words_suffice
            else self._one_by_one(texts.to_pylist())
        )

    def _by_words(self, texts: pa.Array) -> list[bytes]:
        words = Words.between_spaces(texts)
        letters, punctuation = pc.extract_regex(
            words.distinct, _PLAIN_WORD_PATTERN
        ).flatten()
        part_arrays = [
            pc.coalesce(pc.ascii_lower(letters), words.distinct),
            punctuation.fill_null(""),
        ]
        parts = pa.concat_arrays(part_arrays).dictionary_encode()
        ids = self._looked_up(
            parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        ).take(parts.indices)
        ids_per_word = pc.binary_join_element_wise(
            ids[: len(letters)], ids[len(letters) :], pa.scalar(b"", ids.type)
        )

        data, offsets = get_bytes_and_offsets(ids_per_word.take(words.codes))
        return [
            data[start:end].tobytes()
            for start, end in pairwise(offsets[words.bounds(len(texts))])
        ]

    def _looked_up(self, words: list[str]) -> pa.Array:
        cached_ids = list(map(self._remembered.get, words))
        cache_misses = sorted(
            (word for word, ids in zip(words, cached_ids) if ids is None),
            key=str.isalpha,
        )
        new_entries = dict(zip(cache_misses, self._in_rows(cache_misses)))
        self._remembered.update(
            islice(new_entries.items(), _WORD_CACHE_SIZE - len(self._remembered))
        )
        return pa.array(
            [
                new_entries[word] if ids is None else ids
                for word, ids in zip(words, cached_ids)
            ],
            pa.large_binary(),
        )

    def _in_rows(self, words: list[str]) -> Iterator[bytes]:
        """Encode words in batches, joining alphabetic ones into one text for speed if tokens mark word ends."""
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            batch, end_offsets = words[batch_start : batch_start + _WORDS_PER_CALL], []
            if all(map(str.isalpha, batch)) and self._ends_word.any():
                (ids,) = self._one_by_one([" ".join(batch)])
                end_offsets = (
                    4 * np.flatnonzero(self._ends_word[np.frombuffer(ids, "<u4")]) + 4
                ).tolist()
            if len(end_offsets) == len(batch):
                yield from (
                    ids[start:end] for start, end in pairwise([0, *end_offsets])
                )
            else:
                yield from self._one_by_one(batch)

    def _one_by_one(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, "<u4").tobytes() for encoding in encodings]
