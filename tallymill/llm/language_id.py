"""Word-level language identification with backoff to progressively shorter character n-grams.

The cost of an in-vocabulary word is its negative log frequency in each language. An out-of-vocabulary
word gets the mean cost of its known 4-grams, backing off to 3-grams if there are none, and so on down
to single characters. A text is assigned the language with the lowest total cost.

Text in an unsupported language still has a lowest-cost language. It can be recognized by its low
familiarity: few of its words and 4-grams are in the model's vocabulary.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.errors import InvalidInputError
from tallymill.llm.batches import (
    Words,
    map_slices,
    combine_hashes,
    release_memory,
    iter_slices,
)
from tallymill.llm.corpus import in_sample, text_or_empty
from tallymill.session import create_local_df
from tallymill.tasks import register_pickle_by_value
from tallymill.workspace import persist_as_table

UNDETERMINED = "und"

_GRAM_SIZES = (4, 3, 2, 1)
_WHOLE_WORD = 0
_MAX_LANGUAGES = 1000


@dataclass(frozen=True)
class LanguageModel:
    """Word and n-gram cost matrices with one column per language, most common language first."""

    languages: list[str]
    words: pa.Array
    word_costs: np.ndarray
    grams: dict[
        int, tuple[np.ndarray, np.ndarray]
    ]  # n-gram size -> (sorted hashes, costs)
    coverage: (
        np.ndarray
    )  # per language, the expected fraction of in-vocabulary 4-grams in unseen text

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return the ``language``, ``score`` and ``familiarity`` of each text. See ``detect_language``."""
        tokens, words = _tokenize(texts)
        word_stats = np.column_stack(
            [*self._rate(words.distinct), np.ones(len(words.distinct))]
        )
        word_stats *= pc.match_substring_regex(words.distinct, r"\pL").to_numpy(
            zero_copy_only=False
        )[:, None]
        token_stats = _sum_rows_by_group(
            word_stats, words.codes, words.rows, len(tokens.distinct)
        )
        text_stats = _sum_rows_by_group(
            token_stats, tokens.codes, tokens.rows, len(texts)
        )

        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        familiarity = np.zeros(len(texts))
        if self.languages:
            has_words = text_stats[:, -1] > 0
            costs = text_stats[has_words, :-2]
            known_counts = text_stats[has_words, -2]
            word_counts = text_stats[has_words, -1:]
            best_indices = costs.argmin(axis=1)
            predictions[has_words] = np.array(self.languages, object)[best_indices]
            # Words in a text are highly correlated, so evidence grows only with the square root of the word count.
            scores[has_words] = 1 / np.exp(
                (costs.min(axis=1, keepdims=True) - costs) / np.sqrt(word_counts)
            ).sum(axis=1)
            # Add-one smoothing prevents a few unusual words from being treated as an unsupported language.
            familiarity[has_words] = np.minimum(
                (known_counts + 1)
                / (word_counts[:, 0] * self.coverage[best_indices] + 1),
                1,
            )
        columns = [
            pa.array(predictions, pa.string()),
            pa.array(scores),
            pa.array(familiarity),
        ]
        return pa.StructArray.from_arrays(columns, ["language", "score", "familiarity"])

    def _rate(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's costs and known fraction: 1 if in vocabulary, else the fraction of its 4-grams that are."""
        costs = np.zeros((len(words), len(self.languages)))
        vocab_indices = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        costs[vocab_indices >= 0] = self.word_costs[vocab_indices[vocab_indices >= 0]]
        known_fraction, unscored = (vocab_indices >= 0).astype(float), np.flatnonzero(
            vocab_indices < 0
        )
        for size, (known_hashes, ngram_costs) in self.grams.items():
            hashes, word_indices = _hash_ngrams(
                [f" {word} " for word in words.take(unscored).to_pylist()], size
            )
            positions = np.minimum(
                np.searchsorted(known_hashes, hashes), len(known_hashes) - 1
            )
            is_known = known_hashes[positions] == hashes
            match_counts = np.bincount(word_indices[is_known], minlength=len(unscored))
            costs[unscored] = _sum_rows_by_group(
                ngram_costs, positions[is_known], word_indices[is_known], len(unscored)
            )
            costs[unscored] /= np.maximum(match_counts, 1)[:, None]
            if size == _GRAM_SIZES[0]:
                known_fraction[unscored] = match_counts / np.maximum(
                    np.bincount(word_indices, minlength=len(unscored)), 1
                )
            unscored = unscored[match_counts == 0]
        return costs, known_fraction


def train(
    documents: DataFrame,
    sample_size: int = 5000,
    min_share: float = 2e-6,
    max_bytes: int = 256 << 20,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of a hash-based sample of about ``sample_size`` documents per language.

    For each language, keep the words and the n-grams of each size with a relative frequency of at least
    ``min_share``. The model is broadcast to every executor, so the threshold is doubled until it fits in
    ``max_bytes``; pruned words back off to n-grams. Rows with a null ``lang`` are skipped, and if none
    remain the model has no languages. Rows are not deduplicated, and other columns are ignored.
    """
    if min_share <= 0 or max_bytes < 0:
        raise ValueError("min_share must be positive, and max_bytes can't be negative.")
    spark = documents.sparkSession
    labelled = documents.select(
        "doc_id",
        F.col("lang").cast("string").alias("lang"),
        text_or_empty().alias("text"),
    )
    labelled = labelled.filter(F.col("lang").isNotNull())
    lang_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(_MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > _MAX_LANGUAGES:
        raise InvalidInputError(
            f"The column lang has more than {_MAX_LANGUAGES} distinct values."
        )
    lang_lookup = create_local_df(
        spark,
        [(i, *row) for i, row in enumerate(lang_counts)],
        "lang_no int, lang string, total bigint",
    )
    sample = labelled.join(F.broadcast(lang_lookup), "lang").filter(
        in_sample(F.col("total"), sample_size)
    )
    frequencies = _compute_feature_frequencies(sample.select("lang_no", "text"))
    while (
        _estimate_max_bytes(
            frequencies.filter(F.col("share") >= min_share), len(lang_counts)
        )
        > max_bytes
    ):
        min_share *= 2
    features = frequencies.filter(F.col("share") >= min_share).toArrow()

    def build_cost_matrix(size: int) -> tuple[pa.Array, np.ndarray]:
        rows = features.filter(pc.field("size") == size)
        encoded = rows["feature"].combine_chunks().dictionary_encode()
        costs = np.full(
            (len(encoded.dictionary), len(lang_counts)),
            -math.log(min_share / 10),
            np.float32,
        )
        costs[encoded.indices.to_numpy(), rows["lang_no"].to_numpy()] = -np.log(
            rows["share"].to_numpy()
        )
        return encoded.dictionary, costs

    ngrams = {}
    for size in _GRAM_SIZES:
        vocab, costs = build_cost_matrix(size)
        if len(vocab):
            hashes, _ = _hash_ngrams(vocab.to_pylist(), size)
            order = np.argsort(hashes)
            ngrams[size] = hashes[order], costs[order]
    languages = [row.lang for row in lang_counts]
    return LanguageModel(
        languages,
        *build_cost_matrix(_WHOLE_WORD),
        ngrams,
        _compute_coverage(features, len(lang_counts)),
    )


def detect_language(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Return a struct with the full text's ``language``, plus a ``score`` and ``familiarity`` from 0 to 1.

    The score is the confidence in that language, normalized across all languages. Familiarity is the
    text's vocabulary coverage divided by the expected coverage for that language.

    Returns ``und`` with both values at 0 if the text is null or has no letters, or if the model has no
    languages. Ties, such as for text made of unseen characters, resolve to the more common language.
    """
    register_pickle_by_value()
    model_broadcast = spark.sparkContext.broadcast(vars(model))

    @F.arrow_udf("language string, score double, familiarity double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = LanguageModel(**model_broadcast.value)
        for batch in batches:
            yield pa.concat_arrays(
                [
                    local_model.identify(batch[row_slice])
                    for row_slice in iter_slices(batch)
                ]
            )
        release_memory()

    return identify(F.coalesce(text.cast("string"), F.lit("")))


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
    min_familiarity: float = 0.2,
) -> DataFrame:
    """Return the rows, unchanged, whose text is in one of ``languages`` (default: all the model's languages).

    A row is dropped if its text is null or has no letters, if the prediction is ambiguous (``min_score``),
    or if the text resembles none of the training languages (``min_familiarity``).
    """
    prediction = detect_language(documents.sparkSession, model, F.col("text"))
    allowed_languages = list(model.languages if languages is None else languages)
    is_confident = (prediction["score"] >= min_score) & (
        prediction["familiarity"] >= min_familiarity
    )
    return documents.filter(
        prediction["language"].isin(allowed_languages) & is_confident
    )


def _compute_coverage(features: pa.Table, language_count: int) -> np.ndarray:
    """Sum each language's relative 4-gram frequencies, excluding the rarest as a proxy for unseen 4-grams."""
    ngrams = features.filter(pc.field("size") == _GRAM_SIZES[0])
    lang_indices = ngrams["lang_no"].to_numpy()
    frequencies = ngrams["share"].to_numpy()
    min_frequencies = np.ones(language_count)
    np.minimum.at(min_frequencies, lang_indices, frequencies)
    return np.bincount(
        lang_indices,
        frequencies * (frequencies > min_frequencies[lang_indices]),
        language_count,
    )


def _compute_feature_frequencies(sample: DataFrame) -> DataFrame:
    """Return the relative frequency of each word and n-gram within its language and feature size."""
    partial_counts = map_slices(
        sample, _count_words, "lang_no int, feature string, count bigint"
    )
    word_counts = persist_as_table(
        partial_counts.groupBy("lang_no", "feature").agg(F.sum("count").alias("count"))
    )
    padded = F.concat(F.lit(" "), "feature", F.lit(" "))
    ngram_arrays = (
        F.regexp_extract_all(padded, F.lit(f"(?=(.{{{size}}}))."))
        for size in _GRAM_SIZES
    )
    ngram_counts = (
        word_counts.withColumn("feature", F.explode(F.concat(*ngram_arrays)))
        .filter(F.col("feature") != " ")
        .groupBy("lang_no", F.length("feature").alias("size"), "feature")
        .agg(F.sum("count").alias("count"))
    )
    features = persist_as_table(ngram_counts).unionByName(
        word_counts.withColumn("size", F.lit(_WHOLE_WORD))
    )
    # Safe to broadcast: there are five rows per language, and ``train`` limits the number of languages.
    totals = features.groupBy("lang_no", "size").agg(F.sum("count").alias("total"))
    return features.join(F.broadcast(totals), ["lang_no", "size"]).select(
        "lang_no", "size", "feature", (F.col("count") / F.col("total")).alias("share")
    )


def _estimate_max_bytes(features: DataFrame, language_count: int) -> int:
    """Return an upper bound on the size in bytes of ``features`` and of the model built from them.

    Each feature needs its string, a fixed overhead and one cost per language.
    """
    return features.agg(
        F.zeroifnull(F.sum(F.octet_length("feature") + 20 + 4 * language_count))
    ).first()[0]


def _count_words(batch: pa.RecordBatch) -> Sequence:
    results = []
    for lang_index in batch["lang_no"].unique():
        tokens, words = _tokenize(
            batch["text"].filter(pc.equal(batch["lang_no"], lang_index))
        )
        counts = np.bincount(words.codes, np.bincount(tokens.codes)[words.rows]).astype(
            np.int64
        )
        results.append(
            (pa.repeat(lang_index, len(counts)), words.distinct, pa.array(counts))
        )
    return [pa.concat_arrays(column) for column in zip(*results)]


def _tokenize(texts: pa.Array) -> tuple[Words, Words]:
    """Split texts on whitespace, which is cheap, then split only the distinct tokens into lowercase words."""
    tokens = Words.between_spaces(texts)
    return tokens, Words.of(
        pc.split_pattern_regex(pc.utf8_lower(tokens.distinct), r"[^\pL\pM]+")
    )


def _hash_ngrams(strings: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every character n-gram of length ``size``, and the index of its source string."""
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    string_indices = np.repeat(
        np.arange(len(strings)), np.fromiter(map(len, strings), np.int64)
    )
    count = max(len(code_points) - size + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in range(size):
        hashes = combine_hashes(hashes, code_points[offset : offset + count])
    within_string = string_indices[:count] == string_indices[size - 1 :]
    return hashes[within_string], string_indices[:count][within_string]


def _sum_rows_by_group(
    matrix: np.ndarray, row_indices: np.ndarray, group_ids: np.ndarray, group_count: int
) -> np.ndarray:
    """Sum the rows of ``matrix`` at ``row_indices`` by group, one column at a time to limit memory use."""
    sums = np.zeros((group_count, matrix.shape[1]))
    for i, column in enumerate(matrix.T):
        sums[:, i] = np.bincount(group_ids, column[row_indices], group_count)
    return sums
