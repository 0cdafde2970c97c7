"""Connected components of a document graph, computed by iterative contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.joins import skew_join
from tallymill.workspace import persist_as_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` (the smallest reachable id) for each vertex in ``edges`` (``a``, ``b``).

    Each iteration merges every vertex into its first-ranked neighbour, itself included. Iterations alternate
    between id order, which collapses stars in one pass, and a random order, which shrinks long chains by a
    constant factor. Only aggregations and salted joins are used, so a huge component does not cause task skew.
    """
    mappings = []
    edges = persist_as_table(edges.select("a", "b"))
    while not mappings or not edges.isEmpty():
        pairs = F.array(
            *(
                F.struct(F.col(x).alias("vertex"), F.col(y).alias("other"))
                for x in "ab"
                for y in "ab"
            )
        )
        priority = (
            F.xxhash64("other", F.lit(len(mappings)))
            if len(mappings) % 2
            else F.col("other")
        )
        neighbours = edges.select(F.inline(pairs))
        mapping = persist_as_table(
            neighbours.groupBy("vertex").agg(
                F.min_by("other", priority).alias("leader")
            )
        )
        mappings.append(mapping)
        merged = _relabel_vertices(
            _relabel_vertices(edges, "a", mapping), "b", mapping
        ).filter("a <> b")
        edges = persist_as_table(
            merged.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct()
        )

    labels = mappings.pop()
    if mappings:
        while mappings:
            labels = persist_as_table(
                _relabel_vertices(mappings.pop(), "leader", labels)
            )
        min_ids = (
            labels.groupBy(F.col("leader").alias("label"))
            .agg(F.min("vertex"))
            .toDF("vertex", "leader")
        )
        labels = persist_as_table(
            _relabel_vertices(labels, "leader", persist_as_table(min_ids))
        )
    return labels.select(
        F.col("vertex").alias("doc_id"), F.col("leader").alias("component_id")
    )


def _relabel_vertices(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each vertex in ``column`` with its ``leader`` from ``mapping``, leaving unmapped vertices unchanged."""
    lookup = mapping.select(F.col("vertex").alias(column), F.col("leader").alias("new"))
    joined = skew_join(df, lookup, [column], "left")
    return joined.withColumn(column, F.coalesce("new", column)).select(*df.columns)
