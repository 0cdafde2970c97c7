"""Reports and models on the scores in the student cell table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numbers import parse_digits
from tallymill.operators.cells import affects_columns, get_live_cells, pivot_columns

# The student table's well-known columns, as (family, qualifier).
RECORD_COLUMNS = {
    "id_text": ("info", "student_id"),
    "class_name": ("info", "class"),
    "understanding": ("score", "understanding"),
    "programming": ("score", "programming"),
}
_SCORES = ("understanding", "programming")
_SCORE_DIGITS = 3


def build_class_report(mutation_log: DataFrame) -> DataFrame:
    """Report each class's student count and average scores, ignoring invalid scores."""
    return (
        _parse_scores(mutation_log, "class_name")
        .filter(F.col("class_name").isNotNull())
        .groupBy("class_name")
        .agg(
            F.count("*").alias("student_count"),
            *(F.avg(score).alias(f"avg_{score}") for score in _SCORES),
        )
    )


def impute_programming(mutation_log: DataFrame) -> DataFrame:
    """Predict ``programming`` from ``understanding`` by least-squares regression on rows with both scores.

    If ``understanding`` has zero variance in those rows, predict their mean ``programming`` score.
    """
    scores = _parse_scores(mutation_log).filter(F.col("understanding").isNotNull())
    regression_cols = ("programming", "understanding")
    slope = F.coalesce(F.regr_slope(*regression_cols), F.lit(0.0))
    intercept = F.regr_avgy(*regression_cols) - slope * F.regr_avgx(*regression_cols)
    coefficients = scores.agg(
        F.struct(intercept.alias("intercept"), slope.alias("slope"))
    ).scalar()
    predicted = coefficients["intercept"] + coefficients["slope"] * F.col(
        "understanding"
    )
    return scores.select("row_key", *_SCORES, predicted.alias("predicted"))


def _parse_scores(mutation_log: DataFrame, *extra_cols: str) -> DataFrame:
    columns = {name: RECORD_COLUMNS[name] for name in (*_SCORES, *extra_cols)}
    records = pivot_columns(
        get_live_cells(mutation_log.filter(affects_columns(*columns.values()))), columns
    )
    return records.withColumns(
        {name: parse_digits(F.col(name), _SCORE_DIGITS).cast("int") for name in _SCORES}
    )
