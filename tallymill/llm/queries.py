"""Reports that apply each operator to a whole corpus, with digests in place of long outputs."""

import hashlib
import os
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm import (
    bit_sliced_search,
    chat,
    language_id,
    packing,
    pii,
    secret_scan,
)
from tallymill.llm.corpus import load
from tallymill.llm.exact_dedup import find_exact_duplicates
from tallymill.llm.jaccard_join import find_near_duplicate_groups
from tallymill.llm.mixing import mix_sources
from tallymill.llm.substring_dedup import remove_duplicate_substrings
from tallymill.tasks import map_rows
from tallymill.workspace import persist_as_table

SOURCE_WEIGHTS = (1, 2, 3)
END_OF_DOCUMENT = 2


def tokenizer_file() -> str:
    """Return the path of the tokenizer vocabulary used for packing, under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the rule matches, and all spans as text."""

    def prefix_learned_kind(span: Column) -> Column:
        return span.withField(
            "kind",
            F.concat(F.when(span["learned"], "learned_").otherwise(""), span["kind"]),
        )

    findings = pii.find_personal_data(load(spark, sf_dir, "documents"))
    return build_span_report(
        findings.withColumn("spans", F.transform("spans", prefix_learned_kind)),
        pii.KINDS,
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group, marking the one with the largest id as kept."""
    return find_exact_duplicates(load(spark, sf_dir, "documents"), keep="largest")


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of the pattern matches, and all spans as text."""
    return build_span_report(
        secret_scan.find_secrets(load(spark, sf_dir, "documents")), secret_scan.KINDS
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the top five neighbours by inner product for each embedding whose id is divisible by 50."""
    vectors = bit_sliced_search.quantise(load(spark, sf_dir, "embeddings"))
    return bit_sliced_search.search(
        bit_sliced_search.build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the words used from each document when mixing sources with weights 1, 2, 3, 1, ..."""
    return mix_sources(load(spark, sf_dir, "documents"), SOURCE_WEIGHTS).usage()


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the bytes and spans removed per document by deduplicating 100-byte substrings, keeping the first."""
    removed_bytes = F.aggregate(
        "removed",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_duplicate_substrings(load(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the 20% marked ``held_out``."""
    documents = load(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    prediction = language_id.detect_language(
        spark, language_id.train(documents.filter(~held_out)), F.col("text")
    )
    return documents.select(
        "doc_id",
        held_out.alias("held_out"),
        prediction["language"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's near-duplicate group, at 90% Jaccard similarity over three-word shingles."""
    return find_near_duplicate_groups(
        load(spark, sf_dir, "documents"), shingle_words=3, percent=90
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document chunk's position in packed sequences of up to 4,096 tokens, with a token id checksum."""
    chunks = packing.decompose(
        load(spark, sf_dir, "documents"), tokenizer_file(), END_OF_DOCUMENT
    )
    return packing.bucket_sequences(
        chunks.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def build_span_report(findings: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Count the spans of each base kind, hash those spans, and serialise all spans as ``kind:start:end``."""

    def to_sortable_span(span: Column) -> Column:
        rank = F.array_position(
            F.array(*map(F.lit, base_kinds), span["kind"]), span["kind"]
        )
        start, end, kind = (span[name].alias(name) for name in ("start", "end", "kind"))
        return F.struct(start, rank.alias("rank"), end, kind)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    return findings.withColumn(
        "spans", F.sort_array(F.transform("spans", to_sortable_span))
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def chat_round_trip(conversations: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Format ``conversations``, then count and hash the turns and the loss text parsed back from the output.

    ``bad_turns`` counts a conversation's out-of-order turns, and ``ends_well`` flags whether its last turn is valid.
    """
    template = chat.ChatTemplate()
    transcript = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parts = (
        chat.format_conversations(conversations, template, turns_per_part)
        .withColumn("formatted", chat.concat_segments(F.col("segments")))
        .withColumn("turns", template.parse(F.col("formatted")))
        .withColumns(
            {
                "n_turns": F.size("turns").cast("bigint"),
                "transcript": F.array_join(transcript, ""),
                "loss": chat.unescape(
                    chat.concat_segments(
                        F.filter("segments", lambda segment: segment["loss"])
                    )
                ),
                "formatted_chars": F.length("formatted").cast("bigint"),
            }
        )
    )
    # Persist so that formatting runs only once. Only multipart conversations retain their full text.
    is_multipart = F.col("parts") > 1
    hashed_parts = persist_as_table(
        parts.select(
            "conv_id",
            "part",
            "parts",
            "n_turns",
            F.sha2("transcript", 256).alias("turns_sha256"),
            F.length("loss").cast("bigint").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            "formatted_chars",
            F.col("bad_turns").cast("bigint").alias("bad_turns"),
            "ends_well",
            *(
                F.when(is_multipart, F.col(name)).alias(name)
                for name in ("transcript", "loss")
            ),
        )
    )
    single_part = hashed_parts.filter(~is_multipart).drop(
        "part", "parts", "transcript", "loss"
    )
    multipart = (
        hashed_parts.filter(is_multipart)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    digest_input = multipart.select(
        "conv_id",
        "n_turns",
        "transcript",
        "loss",
        "formatted_chars",
        "bad_turns",
        "ends_well",
    )
    return single_part.union(
        map_rows(digest_input, _digest_parts, single_part.schema.simpleString())
    )


def _digest_parts(parts: Iterator[tuple]) -> Iterator[tuple]:
    """Aggregate counts and digests per conversation. SHA-256 is sequential, so ``parts`` must arrive in order."""
    for conv_id, conv_parts in groupby(parts, itemgetter(0)):
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        bad_turns = 0
        turns_digest = hashlib.sha256()
        loss_digest = hashlib.sha256()
        for (
            _,
            part_turns,
            transcript,
            loss_text,
            part_chars,
            part_bad_turns,
            has_valid_end,
        ) in conv_parts:
            n_turns += part_turns
            loss_chars += len(loss_text)
            formatted_chars += part_chars
            bad_turns += part_bad_turns
            turns_digest.update(transcript.encode())
            loss_digest.update(loss_text.encode())
        turns_sha256 = turns_digest.hexdigest()
        loss_sha256 = loss_digest.hexdigest()
        yield conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars, bad_turns, has_valid_end
