"""Near-duplicate detection: an exact Jaccard self-join on word shingles using count-vector R-trees.

1. Vectorize: hash each document's shingles into buckets and count the shingles per bucket.
2. Block: group candidate documents into cells by prefix filtering. Two sets that meet the threshold
   share several of their rarest shingles, so each can skip the most frequent few, such as those from
   boilerplate. For each remaining rare shingle, a document joins the cell of the lowest id containing it.
3. Filter: index each cell's count vectors in an R-tree (see ``count_tree``). Long texts have similar
   counts regardless of content, so candidate pairs are also checked against parity bitmaps, which take
   one or two bits per shingle.
4. Verify: fetch text only for documents with a candidate that passes both filters, and compute the
   exact similarity only for pairs that are not yet connected.

A large cell is split into tiles of bounded size, and its most representative document (the hub) is
replicated to each. This connects a large cluster of near duplicates in linear time. Documents outside
the cell's largest component are then compared against all its tiles, so no edge between components is missed.

A document can be assigned to many tiles, so tiles are processed in enough passes that each pass
shuffles at most about a quarter of the corpus.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import map_batches, map_slices, iter_slices
from tallymill.llm.components import connected_components
from tallymill.llm.corpus import join_by_doc_id, filter_documents_by_id, get_texts_by_id
from tallymill.llm.count_tree import CountTree, meets_jaccard_threshold
from tallymill.llm.shingles import build_shingle_sets, compute_word_log_counts
from tallymill.operators.joins import skew_join
from tallymill.session import get_shuffle_partitions
from tallymill.tasks import map_rows
from tallymill.workspace import persist_as_table, temporary_tables

_HASH_BUCKETS = 256
_SHINGLES_PER_TILE = 4_000_000
# Each pass shuffles about this fraction of the corpus's bytes, or _LEAST_PASS_BYTES if that is larger.
_PASS_FRACTION = 1 / 4
_LEAST_PASS_BYTES = 256 << 20
_PROFILE_SCHEMA = (
    "doc_id bigint, n_bytes bigint, n_shingles bigint, digest binary, point binary, parities binary, "
    "rare array<bigint>, spare int"
)
# Assigns a document to a tile. Documents with the same component_id are already known to be connected.
_TILE_ASSIGNMENT_SCHEMA = (
    "tile bigint, doc_id bigint, component_id bigint, probes boolean, indexed boolean"
)
_TILE_ASSIGNMENT_COLUMNS = ["tile", "doc_id", "component_id", "probes", "indexed"]


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    tile_documents: int = 1024,
) -> DataFrame:
    """Cluster documents by linking pairs whose shingle sets have a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``shingle_words`` words
    is a single shingle. Returns one row per document with ``doc_id``, ``n_shingles`` and ``component_id``,
    the lowest id in its connected component. ``tile_documents`` affects only performance. Shingles are
    compared by their 56-bit hashes.

    Null or blank text has no shingles and matches nothing. Rows with a null id are dropped, and rows
    with the same id are deduplicated, keeping the minimum text. Other columns are ignored. Empty input
    returns an empty DataFrame.
    """
    if shingle_words < 1 or not 0 < percent <= 100 or tile_documents < 1:
        raise ValueError(
            "Shingles and tiles can't be empty, and percent must lie between 1 and 100."
        )
    with temporary_tables() as persist_result:
        corpus = get_texts_by_id(documents)
        word_log_counts = documents.sparkSession.sparkContext.broadcast(
            compute_word_log_counts(corpus)
        )
        return persist_result(
            _cluster_documents(
                corpus,
                _Measure(shingle_words, percent, word_log_counts),
                tile_documents,
            )
        )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the lowest-id row, with all its columns, from each group found by ``find_near_duplicate_groups``."""
    groups = find_near_duplicate_groups(documents, shingle_words, percent)
    return filter_documents_by_id(documents, groups.filter("doc_id = component_id"))


def _cluster_documents(
    corpus: DataFrame, measure: "_Measure", tile_documents: int
) -> DataFrame:
    profiles = persist_as_table(map_slices(corpus, measure.profile, _PROFILE_SCHEMA))

    # Deduplicate identical shingle sets: only the lowest id takes part in the similarity join.
    non_empty = profiles.filter("n_shingles > 0")
    canonical_ids = (
        non_empty.groupBy("digest")
        .agg(F.min("doc_id").alias("b"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicate_edges = skew_join(
        non_empty.select("digest", F.col("doc_id").alias("a")),
        persist_as_table(canonical_ids),
        ["digest"],
    )
    duplicate_edges = persist_as_table(
        duplicate_edges.filter("a <> b").select("a", "b")
    )
    members = _get_cell_members(
        non_empty, duplicate_edges.select(F.col("a").alias("doc_id")), tile_documents
    )

    edges = duplicate_edges.union(
        _find_verified_edges(_assign_initial_tiles(members), profiles, corpus, measure)
    )
    components = connected_components(edges)
    multi_tile_members = members.filter("tiles > 1")
    if not multi_tile_members.isEmpty():
        assignments = _assign_remaining_tiles(
            persist_as_table(_with_components(multi_tile_members, components)),
            tile_documents,
        )
        cross_tile_edges = _find_verified_edges(assignments, profiles, corpus, measure)
        if not cross_tile_edges.isEmpty():
            components = connected_components(
                components.toDF("a", "b").union(cross_tile_edges)
            )
    return _with_components(profiles.select("doc_id", "n_shingles"), components)


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )


def _required_tile_count(tile_documents: int) -> Column:
    return F.ceil(
        F.greatest(
            F.count("*") / tile_documents, F.sum("n_shingles") / _SHINGLES_PER_TILE
        )
    )


def _hashed_tile(count: str) -> Column:
    return F.array(F.pmod(F.xxhash64("doc_id"), count))


def _all_tiles(count: str) -> Column:
    return F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1)


def _get_cell_members(
    profiles: DataFrame, duplicate_ids: DataFrame, tile_documents: int
) -> DataFrame:
    """Return each ``cell``'s documents except ``duplicate_ids``, with its ``tiles`` count and, if split, ``hub``."""

    def explode_rare_shingles(rows: DataFrame) -> DataFrame:
        return rows.select("doc_id", F.explode("rare").alias("shingle"))

    distinct_profiles = join_by_doc_id(profiles, duplicate_ids, "left_anti")
    shingle_stats = (
        explode_rare_shingles(distinct_profiles)
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("cell"), F.count("*").alias("holders"))
    )
    most_frequent_first = F.sort_array(
        F.collect_list(F.struct("holders", "cell")), asc=False
    )
    required_cells = F.array_distinct(
        F.slice("shared.cell", F.col("spare") + 1, F.size("shared"))
    )
    # Drop duplicates after the salted join, which would otherwise write all its input to disk first.
    members = persist_as_table(
        skew_join(
            explode_rare_shingles(profiles),
            persist_as_table(shingle_stats.filter("holders > 1")),
            ["shingle"],
        )
        .groupBy("doc_id")
        .agg(most_frequent_first.alias("shared"), F.sum("holders").alias("typical"))
        .join(distinct_profiles.select("doc_id", "n_shingles", "spare"), "doc_id")
        .select(
            F.explode(required_cells).alias("cell"), "doc_id", "n_shingles", "typical"
        )
    )
    hub = F.min_by("doc_id", F.struct(-F.col("typical"), "doc_id"))
    cells = members.groupBy("cell").agg(
        _required_tile_count(tile_documents).alias("tiles"), hub.alias("hub")
    )
    return skew_join(
        members, persist_as_table(cells.filter("tiles > 1")), ["cell"], "left"
    ).fillna({"tiles": 1})


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to one tile of its cell, and replicate the hub to every tile."""
    tiles = F.when(F.col("doc_id") == F.col("hub"), _all_tiles("tiles")).otherwise(
        _hashed_tile("tiles")
    )
    assignments = members.withColumn("no", F.explode(tiles))
    return assignments.select(
        F.xxhash64("cell", "no"), "doc_id", "doc_id", F.lit(True), F.lit(True)
    ).toDF(*_TILE_ASSIGNMENT_COLUMNS)


def _assign_remaining_tiles(members: DataFrame, tile_documents: int) -> DataFrame:
    """Assign tiles so that members outside their cell's largest component probe every tile of the cell."""
    component_sizes = members.groupBy("cell", "component_id").count()
    largest = component_sizes.groupBy("cell").agg(
        F.max_by("component_id", F.struct("count", "component_id")).alias("largest")
    )
    remaining = skew_join(members, persist_as_table(largest), ["cell"]).filter(
        "component_id <> largest"
    )
    batch_counts = persist_as_table(
        remaining.groupBy("cell").agg(
            _required_tile_count(tile_documents).alias("batches")
        )
    )

    def assign_tiles(
        rows: DataFrame, batch: Column, tile: Column, probes: bool
    ) -> DataFrame:
        return (
            skew_join(rows, batch_counts, ["cell"])
            .withColumn("batch", F.explode(batch))
            .withColumn("no", F.explode(tile))
            .select(
                F.xxhash64("cell", "batch", "no"),
                "doc_id",
                "component_id",
                F.lit(probes),
                F.lit(not probes),
            )
        )

    probe_assignments = assign_tiles(
        remaining, _hashed_tile("batches"), _all_tiles("tiles"), probes=True
    )
    return probe_assignments.union(
        assign_tiles(
            members, _all_tiles("batches"), _hashed_tile("tiles"), probes=False
        )
    ).toDF(*_TILE_ASSIGNMENT_COLUMNS)


def _find_verified_edges(
    assignments: DataFrame, profiles: DataFrame, corpus: DataFrame, measure: "_Measure"
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect the similar documents within each tile."""
    corpus_bytes = profiles.agg(F.zeroifnull(F.sum("n_bytes"))).first()[0]
    bytes_per_pass = max(int(corpus_bytes * _PASS_FRACTION), _LEAST_PASS_BYTES)

    def run_in_passes(
        transform: Callable[[DataFrame], DataFrame], rows: DataFrame, row_bytes: Column
    ) -> DataFrame:
        doc_stats = (
            rows.groupBy("doc_id")
            .count()
            .join(profiles.select("doc_id", row_bytes.alias("bytes")), "doc_id")
        )
        pass_count = (
            doc_stats.agg(F.zeroifnull(F.sum(F.col("count") * F.col("bytes")))).first()[
                0
            ]
            // bytes_per_pass
            + 1
        )
        return reduce(
            DataFrame.union,
            (
                persist_as_table(
                    transform(rows.filter(F.pmod("tile", pass_count) == i))
                )
                for i in range(pass_count)
            ),
        )

    def filter_candidates(rows: DataFrame) -> DataFrame:
        return map_rows(
            _by_tile(rows.join(profiles, "doc_id"), "point", "parities"),
            measure.within_bound,
            _TILE_ASSIGNMENT_SCHEMA,
        )

    def verify_candidates(rows: DataFrame) -> DataFrame:
        return map_batches(
            _by_tile(join_by_doc_id(corpus, rows), "text"),
            measure.verify,
            "a bigint, b bigint",
        )

    candidates = run_in_passes(
        filter_candidates, assignments, F.length("point") + F.length("parities")
    )
    return run_in_passes(verify_candidates, candidates, F.col("n_bytes"))


def _by_tile(rows: DataFrame, *payload: str) -> DataFrame:
    partition_count = get_shuffle_partitions(rows.sparkSession)
    return (
        rows.select(*_TILE_ASSIGNMENT_COLUMNS, *payload)
        .repartition(partition_count, "tile")
        .sortWithinPartitions("tile", "doc_id")
    )


class _Measure:
    """Jaccard similarity settings and the executor-side profiling, filtering and verification steps."""

    def __init__(self, shingle_words: int, percent: int, word_log_counts: Broadcast):
        self._shingle_words = shingle_words
        self._percent = percent
        self._commonness = word_log_counts

    def profile(self, batch: pa.RecordBatch) -> Sequence:
        """Compute each shingle set's size, digest, count vector, parity bitmap and rarest shingles."""
        shingle_sets = self._sets(batch["text"])
        return (
            batch["doc_id"],
            pc.binary_length(batch["text"]).cast(pa.int64()),
            [len(shingles) for shingles in shingle_sets],
            [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets],
            [_count_vector(shingles).tobytes() for shingles in shingle_sets],
            [_parity_bitmap(shingles).tobytes() for shingles in shingle_sets],
            [shingles[: self._rare_count(len(shingles))] for shingles in shingle_sets],
            [self._spare(len(shingles)) for shingles in shingle_sets],
        )

    def within_bound(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        """Yield the assignments with a candidate in their tile that passes the count-vector and parity filters."""
        for _, tile_rows in groupby(rows, itemgetter(0)):
            assignments = list(tile_rows)
            vectors = [
                np.frombuffer(row[-2], f"u{len(row[-2]) // _HASH_BUCKETS}")
                for row in assignments
            ]
            sizes = np.stack(vectors).sum(axis=1, dtype=np.int64).tolist()
            has_candidate = np.zeros(len(assignments), bool)
            for left, right in self._candidates(
                assignments, vectors, np.array([row[2] for row in assignments])
            ):
                needs_check = ~(has_candidate[left] & has_candidate[right])
                for i, j in zip(
                    left[needs_check].tolist(), right[needs_check].tolist()
                ):
                    if not (has_candidate[i] and has_candidate[j]) and self._close(
                        assignments[i][-1], assignments[j][-1], sizes[i] + sizes[j]
                    ):
                        has_candidate[i] = has_candidate[j] = True
                if has_candidate.all():
                    break
            yield from (
                assignments[index][:-2] for index in np.flatnonzero(has_candidate)
            )

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        """Verify each tile's candidate pairs, and yield an edge from each component to the lowest id it merges with."""
        edges = []
        for _, tile_rows in groupby(self._seats_with_sets(batches), itemgetter(0)):
            assignments = list(tile_rows)
            shingle_sets, labels = [row[-1] for row in assignments], np.array(
                [row[2] for row in assignments]
            )
            for left, right in self._candidates(
                assignments,
                [_count_vector(shingles) for shingles in shingle_sets],
                labels,
            ):
                for i, j in zip(left.tolist(), right.tolist()):
                    if labels[i] != labels[j] and self._similar(
                        shingle_sets[i], shingle_sets[j]
                    ):
                        labels[labels == max(labels[i], labels[j])] = min(
                            labels[i], labels[j]
                        )
            edges += {
                (row[2], label)
                for row, label in zip(assignments, labels.tolist())
                if row[2] != label
            }
            if len(edges) >= 10_000:
                yield list(zip(*edges))
                edges = []
        if edges:
            yield list(zip(*edges))

    def _candidates(
        self, assignments: list[tuple], vectors: list[np.ndarray], labels: np.ndarray
    ) -> Iterator[tuple]:
        """Yield unique index pairs within the count-vector bound, skipping those whose current ``labels`` match."""
        is_probe, is_indexed = np.array([row[3:5] for row in assignments]).T
        if not is_probe.any() or not is_indexed.any():
            return
        count_matrix = np.stack(vectors)
        tree = CountTree(
            count_matrix,
            count_matrix.sum(axis=1, dtype=np.int64),
            np.flatnonzero(is_indexed),
        )
        for left, right in tree.candidates(np.flatnonzero(is_probe), self._percent):
            needs_check = (labels[left] != labels[right]) & (
                (left < right) | ~is_indexed[left]
            )
            yield left[needs_check], right[needs_check]

    def _spare(self, size: int) -> int:
        """Return how many rare shingles a set may skip, which is less than half its overlap with any similar set."""
        return size * self._percent * (100 - self._percent) // 80_000

    def _rare_count(self, size: int) -> int:
        """Return the prefix length, i.e. the number of rarest shingles to keep.

        This is one more than the number of shingles a similar set can be missing, plus the number
        that this set and the largest possible similar set may each skip.
        """
        return (
            size * (100 - self._percent) // 100
            + 1
            + self._spare(size)
            + self._spare(size * 100 // self._percent)
        )

    def _close(self, left: bytes, right: bytes, total_size: int) -> bool:
        """Apply the parity bitmap filter. Each differing bit implies a shingle in the symmetric difference."""
        shorter, longer = (
            np.frombuffer(bitmap, np.uint64)
            for bitmap in sorted((left, right), key=len)
        )
        hamming_distance = int(
            np.bitwise_count(
                np.bitwise_xor.reduce(longer.reshape(-1, len(shorter))) ^ shorter
            ).sum()
        )
        return meets_jaccard_threshold(
            (total_size - hamming_distance) // 2, total_size, self._percent
        )

    def _similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        overlap = np.count_nonzero(
            right.take(np.searchsorted(right, left), mode="clip") == left
        )
        return meets_jaccard_threshold(overlap, len(left) + len(right), self._percent)

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        return build_shingle_sets(texts, self._shingle_words, self._commonness.value)

    def _seats_with_sets(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                assignment_columns = (
                    batch[name][row_slice].to_pylist()
                    for name in _TILE_ASSIGNMENT_COLUMNS
                )
                yield from zip(
                    *assignment_columns, self._sets(batch["text"][row_slice])
                )


def _count_vector(shingles: np.ndarray) -> np.ndarray:
    counts = np.bincount(shingles % _HASH_BUCKETS, minlength=_HASH_BUCKETS)
    return counts.astype(np.min_scalar_type(counts.max()))


def _parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Return one bit per hash bucket, set if the bucket's count is odd.

    The bucket count is a power of two, so a longer bitmap can be XOR-folded to match a shorter one.
    """
    bucket_count = max(1 << len(shingles).bit_length(), 64)
    return np.packbits(
        np.bincount(
            (shingles // _HASH_BUCKETS) & (bucket_count - 1), minlength=bucket_count
        ).astype(np.uint8)
        & 1
    )
