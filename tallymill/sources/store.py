"""Atomic appends and upserts on plain Parquet directories.

A write adds a *segment*, an ordinary directory written by Spark, and then publishes a small commit
manifest that lists the active segments::

    <store>/<table>/<segment>/part-*.parquet
    <store>/commits/<version>/commit.json

Commits are atomic, an upsert writes only the affected rows, and segments are immutable.
Compaction runs as a separate job (``jobs.online_compaction``). This module never deletes data:
``Store.unused_folders`` lists cleanup candidates for a retention policy. Concurrent writers are
supported on file systems with atomic directory renames.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymill.errors import ConcurrentChangeError
from tallymill.operators.upsert import conform_to_schema, upsert_layers
from tallymill.session import create_local_df
from tallymill.sources.folders import Location, escape_glob

_log = logging.getLogger(__name__)

# A segment is identified by its directory name.
Segment = str


@dataclass(frozen=True)
class Table:
    """The definition of a table in a store.

    With ``keys``, writes are upserts: keys must be non-null and unique within each write, and the
    latest row per key is kept. With ``combine``, that function merges rows from multiple writes.
    With neither, writes are appended. ``layout`` controls how rows are distributed across files.
    ``partition_by`` names the partition column, enabling partition pruning for filters on it.
    """

    name: str
    schema: str
    keys: tuple[str, ...] = ()
    combine: Callable[[DataFrame], DataFrame] | None = None
    layout: Callable[[DataFrame], DataFrame] | None = None
    partition_by: str | None = None


class Batch(NamedTuple):
    """A writer ID and its monotonically increasing batch number, used to detect replays."""

    writer: str
    number: int


class _CommitManifest(NamedTuple):
    version: int
    segments: dict[str, list[Segment]]
    batches: dict[str, int]
    description: dict[str, Any]

    def holds(self, batch: Batch | None) -> bool:
        return (
            batch is not None
            and batch.writer in self.batches
            and self.batches[batch.writer] >= batch.number
        )


class Store:
    """A directory of tables that share a commit log and can be updated in one transaction."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = Location(spark, path)
        self.path = self._root.path

    def begin(self, batch: Batch | None = None) -> Transaction:
        """Begin a transaction from the latest commit."""
        return Transaction(self, self._latest(), batch)

    def read(self, table: Table, predicate: Column | None = None) -> DataFrame:
        """Return the current snapshot of the table, which is unaffected by later commits."""
        return self.begin().read(table, predicate)

    def write(self, table: Table, df: DataFrame, batch: Batch | None = None) -> bool:
        """Append or upsert ``df`` in one commit. Return False if ``batch`` was already committed."""
        transaction = self.begin(batch)
        if transaction.is_replay:
            return False
        transaction.write(table, df)
        transaction.commit()
        return True

    def compact(self, table: Table, segments: Sequence[Segment] | None = None) -> None:
        """Compact ``segments`` (all by default) into one without blocking readers or other writers.

        For a table with keys the segments must be consecutive.
        """
        transaction = self.begin()
        transaction.merge(
            table, transaction.segments(table) if segments is None else segments
        )
        transaction.commit()

    def segments_in_use(self, table: Table) -> dict[Segment, str]:
        """Map the table's active segments, oldest first, to their directory paths."""
        return {
            segment: self._folder(table, segment)
            for segment in self.begin().segments(table)
        }

    def unused_folders(self) -> list[str]:
        """Return the paths of segments not in the latest commit, including those of in-progress writes."""
        tables = [name for name in self._root.visible_names() if name != "commits"]
        existing = [
            (table, name)
            for table in tables
            for name in (self._root / table).visible_names()
        ]
        active = self._latest().segments
        return [
            f"{self.path}/{table}/{name}"
            for table, name in existing
            if name not in active.get(table, ())
        ]

    def _folder(self, table: Table, segment: Segment) -> str:
        return f"{self.path}/{table.name}/{segment}"

    def _commit_file(self, version: int) -> Location:
        return self._root / f"commits/{version:012d}/commit.json"

    def _latest(self) -> _CommitManifest:
        """Find the latest commit by exponential search to avoid listing the commit log."""
        version, step = 0, 1
        while step:
            if self._commit_file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        if version == 0:
            return _CommitManifest(0, {}, {}, {})
        payload = json.loads(self._commit_file(version).read_text())
        return _CommitManifest(
            version, payload["segments"], payload["batches"], payload["description"]
        )

    def _publish(self, manifest: _CommitManifest) -> bool:
        """Try to commit a version. A rename never replaces a non-empty directory, so only one writer succeeds."""
        attempt_id = uuid.uuid4().hex
        manifest_json = json.dumps({"attempt": attempt_id, **manifest._asdict()})
        staging_dir = self._root / f"commits/_draft-{attempt_id}"
        (staging_dir / "commit.json").write_text(manifest_json)
        commit_file = self._commit_file(manifest.version)
        try:
            staging_dir.move_to(commit_file.parent)
        except OSError:
            if not commit_file.exists():
                raise
        return commit_file.read_text() == manifest_json


class Transaction:
    """A transaction that reads from a single snapshot and commits its writes atomically."""

    def __init__(
        self, store: Store, base_manifest: _CommitManifest, batch: Batch | None
    ):
        self._store = store
        self._base = base_manifest
        self._batch = batch
        self._tables_read: set[str] = set()
        self._changes: list[tuple[Table, Segment, Sequence[Segment]]] = []

    @property
    def version(self) -> int:
        """The snapshot version, equal to the number of commits visible to this transaction."""
        return self._base.version

    @property
    def description(self) -> dict[str, Any]:
        """The store metadata recorded by the last ``reset``."""
        return self._base.description

    @property
    def is_replay(self) -> bool:
        """Whether this transaction's batch has already been committed."""
        return self._base.holds(self._batch)

    def segments(self, table: Table) -> list[Segment]:
        """Return the table's segments, oldest first."""
        return self._base.segments.get(table.name, [])

    def was_written(self, table: Table) -> bool:
        """Return whether the table has any segments. This counts as a read for conflict detection."""
        self._tables_read.add(table.name)
        return bool(self.segments(table))

    def read(self, table: Table, predicate: Column | None = None) -> DataFrame:
        """Read the table. The commit fails if a concurrent writer modifies it first.

        ``predicate`` is applied before segments are merged, so it must keep or drop all rows of a key.
        """
        self._tables_read.add(table.name)
        return self._resolve(table, self.segments(table), predicate)

    def write(self, table: Table, df: DataFrame) -> DataFrame:
        """Append or upsert ``df`` and return a DataFrame backed by the newly written files."""
        return self._add_segment(table, df, replaces=[])

    def replace(self, table: Table, df: DataFrame) -> None:
        """Replace the table's contents as of the start of the transaction with ``df``."""
        self._add_segment(table, df, self.segments(table))

    def merge(self, table: Table, segments: Sequence[Segment]) -> None:
        """Compact ``segments`` into one without changing the table's contents."""
        if segments:
            df = self._resolve(table, segments)
            output_df = df if table.layout else df.hint("rebalance")
            self._add_segment(table, output_df, segments)

    def commit(self) -> None:
        """Commit all writes atomically, rebasing onto any concurrent appends."""
        latest = self._base
        while self._changes and not latest.holds(self._batch):
            manifest = self._applied_to(latest)
            if self._store._publish(manifest):
                _log.info(
                    "Committed version %d of %s", manifest.version, self._store.path
                )
                return
            latest = self._store._latest()

    def reset(self, description: dict[str, Any]) -> None:
        """Publish an empty version of the store with a new description. Call this instead of ``commit``."""
        if not self._store._publish(
            _CommitManifest(self.version + 1, {}, {}, description)
        ):
            raise ConcurrentChangeError("The store changed before it could be reset.")

    def _applied_to(self, latest: _CommitManifest) -> _CommitManifest:
        for name in self._tables_read:
            if latest.segments.get(name) != self._base.segments.get(name):
                raise ConcurrentChangeError(f"Table {name} changed after it was read.")
        segments = dict(latest.segments)
        for table, new_segment, replaced in self._changes:
            current_segments = segments.get(table.name, [])
            if not set(replaced) <= set(current_segments):
                raise ConcurrentChangeError(
                    f"Table {table.name} was rewritten by another job."
                )
            position = (
                current_segments.index(replaced[0])
                if replaced
                else len(current_segments)
            )
            updated_segments = [
                *current_segments[:position],
                new_segment,
                *current_segments[position:],
            ]
            segments[table.name] = [
                segment for segment in updated_segments if segment not in replaced
            ]
        batches = latest.batches | dict([self._batch] if self._batch else [])
        return _CommitManifest(
            latest.version + 1, segments, batches, latest.description
        )

    def _add_segment(
        self, table: Table, df: DataFrame, replaces: Sequence[Segment]
    ) -> DataFrame:
        segment = uuid.uuid4().hex
        conformed_df = conform_to_schema(df, StructType.fromDDL(table.schema))
        output_df = table.layout(conformed_df) if table.layout else conformed_df
        output_df.write.parquet(
            self._store._folder(table, segment), partitionBy=table.partition_by
        )
        self._changes.append((table, segment, replaces))
        return self._scan(table, [segment])

    def _scan(
        self, table: Table, segments: Sequence[Segment], predicate: Column | None = None
    ) -> DataFrame:
        spark = self._store.spark
        if not segments:
            return create_local_df(spark, [], table.schema)
        paths = [
            escape_glob(self._store._folder(table, segment)) for segment in segments
        ]
        reader = spark.read.schema(table.schema)
        if table.partition_by:
            # Partition discovery supports one root path at a time and puts the partition column last.
            df = reduce(DataFrame.unionByName, map(reader.parquet, paths))
            df = df.select(StructType.fromDDL(table.schema).names)
        else:
            df = reader.parquet(*paths)
        return df if predicate is None else df.filter(predicate)

    def _resolve(
        self, table: Table, segments: Sequence[Segment], predicate: Column | None = None
    ) -> DataFrame:
        if len(segments) > 1 and table.keys:
            return upsert_layers(
                [self._scan(table, [segment], predicate) for segment in segments],
                table.keys,
            )
        df = self._scan(table, segments, predicate)
        return table.combine(df) if len(segments) > 1 and table.combine else df
