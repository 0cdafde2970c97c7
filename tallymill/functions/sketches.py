"""Mergeable, bounded-size sketches for approximate aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 HyperLogLog buckets: at most 16 KiB per sketch, with a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14


def distinct_sketch(*columns: Column | str) -> Column:
    """Build a HyperLogLog sketch of the distinct values, for ``hll_union_agg`` and ``hll_sketch_estimate``.

    Values are hashed first, because the sketch would ignore an empty string.
    """
    return F.hll_sketch_agg(F.xxhash64(*columns), _HLL_LG_CONFIG_K)
