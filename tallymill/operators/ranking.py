"""Top-k reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows ordered by ``order_by``, with a one-based rank in ``place``.

    Each task keeps only its local top ``n`` rows, which avoids a full sort.
    """
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def top_n_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows for each ``key``, with a one-based rank in ``place``.

    Spark applies the limit within each task before the shuffle, which limits skew from hot keys.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)
