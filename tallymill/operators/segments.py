"""Usage segmentation: k-means clustering on each phone's mean upload and download size."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numbers import wide_sum
from tallymill.workspace import materialize

# k-means can converge to a poor local optimum. Restart with a new initialization, up to _MAX_STARTS
# runs in total, while it finds too few centroids or the unexplained variance ratio exceeds the threshold.
_MAX_STARTS = 8
_UNEXPLAINED_VARIANCE_THRESHOLD = 0.4


def build_usage_features(records: DataFrame) -> DataFrame:
    """Compute the log-transformed mean upload and download size for each phone."""

    def log_mean(flow_col: str) -> Column:
        return F.log1p(
            F.greatest(wide_sum(flow_col).cast("double") / F.count("*"), F.lit(0.0))
        )

    return records.groupBy("phone").agg(
        log_mean("up_flow").alias("up_level"), log_mean("down_flow").alias("down_level")
    )


def cluster_by_usage(
    records: DataFrame, num_segments: int = 4, seed: int = 1
) -> DataFrame:
    """Fit up to ``num_segments`` centroids, numbered by ascending usage, and assign each phone to the nearest."""
    features = materialize(build_usage_features(records))
    centroids = sorted(_fit_centroids(features, num_segments, seed), key=sum)
    candidates = [
        F.struct(
            ((F.col("up_level") - up) ** 2 + (F.col("down_level") - down) ** 2).alias(
                "distance"
            ),
            F.lit(segment).alias("segment"),
            F.lit(up).alias("centre_up"),
            F.lit(down).alias("centre_down"),
        )
        for segment, (up, down) in enumerate(centroids)
    ]
    return features.withColumn("nearest", F.array_min(F.array(*candidates))).select(
        *features.columns, "nearest.segment", "nearest.centre_up", "nearest.centre_down"
    )


def _fit_centroids(features: DataFrame, k: int, seed: int) -> list[list[float]]:
    baseline_cost, *mean = features.agg(
        (F.var_pop("up_level") + F.var_pop("down_level")) * F.count("*"),
        F.zeroifnull(F.avg("up_level")),
        F.zeroifnull(F.avg("down_level")),
    ).first()
    if not baseline_cost or k == 1:
        return [mean]

    vectors = features.select(
        array_to_vector(F.array("up_level", "down_level")).alias("features")
    )
    models = []
    for attempt in range(_MAX_STARTS):
        model = KMeans(
            k=k, seed=seed + attempt, initSteps=2 + attempt, tol=0.01, maxIter=30
        ).fit(vectors)
        models.append(model)
        cost = model.summary.trainingCost
        if cost <= _UNEXPLAINED_VARIANCE_THRESHOLD * baseline_cost and (
            len(model.clusterCenters()) == k or cost == 0
        ):
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]
