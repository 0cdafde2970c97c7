"""Running traffic totals per phone, computed from streaming logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymill.operators.traffic import aggregate_flows, parse_lines
from tallymill.sources.store import Store, Table
from tallymill.streaming.batches import make_table_writer, start_foreach_batch

# Invalid lines are counted in the same table, with one row per error status.
_TOTALS = Table(
    "running_totals",
    "status string, phone string, line_count bigint, up_flow bigint, down_flow bigint, sum_flow bigint",
    keys=("status", "phone"),
)


def start_traffic_totals(
    lines: DataFrame, store: Store, checkpoint_path: str, interval: str | None = None
) -> StreamingQuery:
    """Aggregate a stream of ``raw_line`` by phone and upsert the totals that change in each batch."""
    totals = aggregate_flows(parse_lines(lines).fillna("", ["phone"]), "status")
    return start_foreach_batch(
        totals, make_table_writer(store, _TOTALS), checkpoint_path, interval, "update"
    )


def read_totals(store: Store) -> DataFrame:
    """Return the running totals for each phone."""
    return store.read(_TOTALS, F.col("status") == "ok").drop("status")


def read_invalid_counts(store: Store) -> DataFrame:
    """Return the running count of invalid lines by ``status``."""
    return store.read(_TOTALS, F.col("status") != "ok").select("status", "line_count")
