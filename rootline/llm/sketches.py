"""Mergeable quantile sketches of non-negative values, stored as rows of ``(keys..., bucket, n)``.

Buckets grow geometrically (DDSketch; Masson, Rim and Lee, 2019), so a quantile is within one percent
of the true value, and a sketch has at most a few thousand rows regardless of input size.
Merging sums the counts, so results are independent of row order and partitioning.
"""

from collections.abc import Sequence
from math import log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
# Values at or below this threshold are treated as zero.
MIN_MAGNITUDE = 1e-6

_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch per key from the non-null values of ``value_col``."""
    bucket = F.ceil(
        F.log(F.greatest(F.col(value_col) / MIN_MAGNITUDE, F.lit(1.0)))
        / log(_GROWTH_FACTOR)
    )
    return (
        df.dropna(subset=value_col)
        .groupBy(*keys, bucket.alias("bucket"))
        .agg(F.count("*").alias("n"))
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by ``keys``, to combine several corpora or roll up finer-grained groups."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return each key's value count ``n`` and an approximate quantile column for each ``name=probability``.

    The quantile is the smallest bucket value whose cumulative fraction is at least the probability.
    """
    key_window = Window.partitionBy(*keys)
    cdf = F.sum("n").over(key_window.orderBy("bucket")) / F.sum("n").over(key_window)
    midpoint = (
        MIN_MAGNITUDE * F.pow(F.lit(_GROWTH_FACTOR), "bucket") * (1 - RELATIVE_ERROR)
    )
    value = F.when(F.col("bucket") > 0, midpoint).otherwise(0.0)
    estimates = (
        F.min(F.when(F.col("reached") >= p, value)).alias(name)
        for name, p in probabilities.items()
    )
    return (
        merge(sketches, keys)
        .withColumn("reached", cdf)
        .groupBy(*keys)
        .agg(F.sum("n").alias("n"), *estimates)
    )
