"""Materialize large intermediate results in the shared scratch directory so that they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rootline.plans.checkpoints import new_scratch_path

_LOW_RESOURCE_SETTINGS = {
    # Delete shuffle files as soon as each write finishes instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit the batch size: sending a batch of texts to Python holds several off-heap copies of it.
    "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
}


@contextmanager
def frugally(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply Spark settings that reduce executor disk and memory usage."""
    original_settings = {name: spark.conf.get(name) for name in _LOW_RESOURCE_SETTINGS}
    try:
        for name, value in _LOW_RESOURCE_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize the DataFrame as compressed Parquet and read it back, so downstream reads can prune columns."""
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    with frugally(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
