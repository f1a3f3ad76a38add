"""Batch and streaming readers for Parquet logs with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an entire Parquet file or directory. The explicit schema avoids reading footers for inference."""
    return spark.read.schema(schema).parquet(path)


def file_stream_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that, unlike Spark's default, does not skip files with old timestamps."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_log(
    spark: SparkSession,
    directory: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories, oldest first."""
    return file_stream_reader(spark, schema, files_per_batch).parquet(
        directory, recursiveFileLookup=True
    )


def as_edge_log(edges: DataFrame) -> DataFrame:
    """Convert a table with one ``(child_id, parent_id)`` row per child to an edge log.

    The ``seq`` values are unique but arbitrary. Order does not matter because each child appears only once.
    """
    seq = F.monotonically_increasing_id().alias("seq")
    return edges.select(
        seq, "child_id", "parent_id", F.current_timestamp().alias("sent_at")
    )
