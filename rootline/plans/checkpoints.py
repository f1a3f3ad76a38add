"""Reliable checkpoints with size metrics.

Iterative jobs use these to truncate their query plans. Data is written to the shared directory set by
``spark.checkpoint.dir``, so it survives the loss of any executor. Its size is measured during the
write, so later joins can decide whether to broadcast from the observed size instead of an estimate.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from urllib.parse import urlparse

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from rootline.functions.columns import ColumnOrName
from rootline.plans import settings
from rootline.sinks.folders import FileSystem

CHECKPOINT_DIR = "spark.checkpoint.dir"

_CACHE_COMPRESSION_KEY = "spark.sql.inMemoryColumnarStorage.compressed"
_BROADCAST_TO_TINY_RATIO = 16
_TABLES_TO_RELEASE: ContextVar[list[str]] = ContextVar("tables_to_release")


@dataclass(frozen=True)
class SizedDataFrame:
    """A DataFrame with upper bounds on its row count and uncompressed size in bytes."""

    df: DataFrame
    rows: int
    size: int
    metrics: dict[str, int] = field(default_factory=dict)

    @property
    def is_small(self) -> bool:
        """Whether the DataFrame is known to be small enough to broadcast."""
        return self.size <= settings.broadcast_bytes(self.df.sparkSession)

    @property
    def is_tiny(self) -> bool:
        """Whether broadcasting the whole DataFrame is cheaper than running an extra job to prune it."""
        return self.size * _BROADCAST_TO_TINY_RATIO <= settings.broadcast_bytes(
            self.df.sparkSession
        )

    def bounding(self, df: DataFrame, growth: int = 1) -> SizedDataFrame:
        """Propagate the size bounds to a DataFrame that is at most ``growth`` times as large."""
        return SizedDataFrame(df, self.rows * growth, self.size * growth)

    def where(self, condition: ColumnOrName) -> SizedDataFrame:
        """Filter rows, preserving the size bounds."""
        return self.bounding(self.df.where(condition))

    def select(self, *columns: ColumnOrName) -> SizedDataFrame:
        """Select or rename columns, preserving the size bounds."""
        return self.bounding(self.df.select(*columns))

    def union(self, other: SizedDataFrame) -> SizedDataFrame:
        """Union with ``other`` by column name, summing the size bounds."""
        return SizedDataFrame(
            self.df.unionByName(other.df),
            self.rows + other.rows,
            self.size + other.size,
        )


def get_app_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    active_dir = context.getCheckpointDir()
    if configured_dir and not (
        active_dir and urlparse(configured_dir).path.strip("./") in active_dir
    ):
        context.setCheckpointDir(configured_dir)
    elif not active_dir:
        if not context.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="rootline-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared checkpoint directory."""
    return f"{get_app_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that ``checkpoint`` wrote within the block, since Spark's cleaner never does."""
    paths: list[str] = []
    token = _TABLES_TO_RELEASE.set(paths)
    try:
        yield
    finally:
        _TABLES_TO_RELEASE.reset(token)
        for path in paths:
            FileSystem(spark, path).remove_folder(path)


@contextmanager
def read_once(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a source on the executors' disks so that all jobs in the block share a single read.

    Partitions that are lost, or needed after the block exits, are read from the source again.
    """
    if df.storageLevel != StorageLevel.NONE:
        yield df
        return
    # Disable cache compression: dictionary-encoding the ids costs more than all the scans over them.
    conf = df.sparkSession.conf
    was_compressed = conf.get(_CACHE_COMPRESSION_KEY)
    conf.set(_CACHE_COMPRESSION_KEY, "false")
    try:
        yield df.persist(StorageLevel.DISK_ONLY)
    finally:
        conf.set(_CACHE_COMPRESSION_KEY, was_compressed)
        df.unpersist()


def checkpoint(
    df: DataFrame, *, as_table: bool = False, **metrics: str
) -> SizedDataFrame:
    """Materialize the DataFrame in the shared checkpoint directory, measuring its size in the same job.

    Each extra keyword names a SQL aggregate whose value is stored in ``SizedDataFrame.metrics``. A checkpoint
    inherits the optimizer's size estimate, which joins multiply without limit; ``as_table`` writes
    Parquet instead, which resets the estimate.
    """
    spark = df.sparkSession
    row_size_sql = " + ".join(
        _size_sql(f"`{column.name}`", column.dataType) for column in df.schema
    )
    metrics |= {"_rows": "count(*)", "_size": f"coalesce(sum({row_size_sql}), 0)"}
    observation = Observation()
    observed = df.observe(
        observation, *(F.expr(f"{sql} AS {name}") for name, sql in metrics.items())
    )
    if as_table:
        path = new_scratch_path(spark, "table")
        _TABLES_TO_RELEASE.get([]).append(path)
        observed.write.parquet(path)
        materialized = spark.read.schema(df.schema).parquet(path)
    else:
        get_app_checkpoint_dir(spark)
        materialized = observed.checkpoint()
    metric_values = dict(observation.get)
    return SizedDataFrame(
        materialized,
        metric_values.pop("_rows"),
        metric_values.pop("_size"),
        metric_values,
    )


def _size_sql(name: str, data_type: DataType) -> str:
    """Return a SQL expression for a value's size in bytes within a row, including offsets and padding."""
    if isinstance(data_type, StringType | BinaryType):
        return f"coalesce(octet_length({name}) + 16L, 8L)"
    if isinstance(data_type, ArrayType):
        return f"coalesce(octet_length(concat_ws('', {name})) + 16L * array_size({name}) + 24L, 8L)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _size_sql(f"{name}.`{subfield.name}`", subfield.dataType)
                    for subfield in data_type
                ),
            ]
        )
    return "8L"
