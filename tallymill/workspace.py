"""Persist intermediate results in the cluster's shared workspace directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallymill.session import override_conf
from tallymill.sources.folders import Location, escape_glob

# Small row groups limit writer memory and allow fine-grained input splits.
_TABLE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 << 20)}
_TABLE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Sending an Arrow batch to Python holds several copies of it off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}
# The cleanup stack of the innermost active ``temporary_tables`` block.
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_workspace_root(spark: SparkSession) -> str:
    """Return this application's folder below ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if current_dir is None or not Location(spark, configured_dir).holds(
            Location(spark, current_dir)
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallymill-"))
    return sc.getCheckpointDir()


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the workspace."""
    return f"{get_workspace_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the workspace so that it is never recomputed."""
    get_workspace_root(df.sparkSession)
    return df.checkpoint()


def persist_as_table(df: DataFrame) -> DataFrame:
    """Write ``df`` to the workspace as a Parquet table that lasts until the application exits, and read it back.

    Unlike a checkpoint, the table is compressed and supports column pruning. Upstream shuffle files
    are cleaned up immediately, so a long job only needs disk space for one step at a time.
    Inside a ``temporary_tables`` block, the table is deleted when the block exits.
    """
    return _write_table(df, _cleanup_stack.get())


@contextmanager
def temporary_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables created by ``persist_as_table`` inside the block when it exits.

    Yields a function that persists the block's result as ``persist_as_table`` would in the enclosing scope.
    """
    outer_stack = _cleanup_stack.get()
    with ExitStack() as inner_stack:
        inner_stack.callback(_cleanup_stack.reset, _cleanup_stack.set(inner_stack))
        yield lambda df: _write_table(df, outer_stack)


def _write_table(df: DataFrame, cleanup: ExitStack | None) -> DataFrame:
    spark = df.sparkSession
    table_dir = ScratchFolder(Location(spark, get_workspace_root(spark)), "table")
    table_dir.discard_on_exit()
    if cleanup is not None:
        cleanup.callback(table_dir.discard)
    with override_conf(spark, _TABLE_SETTINGS):
        df.write.mode("append").options(**_TABLE_OPTIONS).parquet(
            table_dir.location.path
        )
    return spark.read.schema(df.schema).parquet(escape_glob(table_dir.location.path))


def materialize_and_aggregate(df: DataFrame, *aggregates: Column) -> tuple:
    """Return ``materialize(df)`` followed by the values of ``aggregates``, computed in the same pass."""
    observation = Observation()
    names = [f"total_{i}" for i in range(len(aggregates))]
    materialized_df = materialize(
        df.observe(
            observation, *(expr.alias(name) for expr, name in zip(aggregates, names))
        )
    )
    metrics = observation.get
    return materialized_df, *(metrics[name] for name in names)


class ScratchFolder:
    """A uniquely named directory created by this object. These are the only directories the library deletes."""

    def __init__(self, parent: Location, prefix: str):
        self.location = parent / f"{prefix}-{uuid.uuid4().hex}"
        self.location.make_folder()

    def discard(self) -> None:
        """Delete the directory and its contents."""
        self.location.file_system.delete(self.location.hadoop_path, True)

    def discard_on_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self.location.file_system.deleteOnExit(self.location.hadoop_path)

    @contextmanager
    def discarded_on_error(self) -> Iterator[Location]:
        """Delete the directory if the block raises an exception."""
        try:
            yield self.location
        except BaseException:
            self.discard()
            raise

    def __enter__(self) -> Location:
        return self.location

    def __exit__(self, *_exc_info: object) -> None:
        self.discard()
