"""Shuffle many small values as a few rows by packing the values for each ``shard`` into arrays.

With many map tasks and shards, one row per task and shard would leave most rows nearly empty. A task with few
values packs one row per partition instead. That row has a negative ``shard`` and covers all shards in the partition.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rootline.plans import settings

_SHARDS_PER_PARTITION = 8
_FEWEST_PER_SHARD = 256


def shard_count(spark: SparkSession) -> int:
    """Return the shard count: several per shuffle partition, so a task holds only part of its input at a time."""
    return _SHARDS_PER_PARTITION * settings.shuffle_partitions(spark)


def pack_by_shard(shards: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per non-empty ``shard``, with each column's values packed into a list."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    sizes = np.bincount(shards)
    non_empty_shards = np.flatnonzero(sizes)
    offsets = np.append(0, np.cumsum(sizes[non_empty_shards])).astype(np.int32)
    lists = {
        name: pa.ListArray.from_arrays(offsets, values.take(order))
        for name, values in columns.items()
    }
    return pa.record_batch({"shard": non_empty_shards, **lists})


def pack_by_shard_or_partition(
    shards: np.ndarray, n_shards: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Pack by shard if there are enough values to fill ``shard_count`` rows, otherwise by partition."""
    if len(shards) < _FEWEST_PER_SHARD * n_shards:
        n_partitions = n_shards // _SHARDS_PER_PARTITION
        rows = pack_by_shard(shards % n_partitions, **columns)
        return rows.set_column(0, "shard", pc.subtract(rows["shard"], n_partitions))
    return pack_by_shard(shards, **columns)


def repartition_by_shard(rows: DataFrame, *order: str) -> DataFrame:
    """Distribute shards evenly across partitions, and sort each partition by shard and then by ``order``."""
    n_partitions = settings.shuffle_partitions(rows.sparkSession)
    repartitioned = rows.repartitionById(
        n_partitions, F.pmod("shard", F.lit(n_partitions)).cast("int")
    )
    return repartitioned.sortWithinPartitions("shard", *order)


def copartition_with_lookups(rows: DataFrame, lookups: DataFrame) -> DataFrame:
    """Union and repartition the two tables so that each shard's ``lookups`` immediately precede its ``rows``."""
    lookups, rows = _with_empty_arrays(lookups, rows), _with_empty_arrays(rows, lookups)
    lookups = lookups.withColumn("is_row", F.lit(False))
    rows = rows.withColumn("is_row", F.lit(True))
    return repartition_by_shard(
        lookups.unionByName(rows, allowMissingColumns=True), "is_row"
    )


def iter_batches_with_lookups(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Table]]:
    """Split the output of ``copartition_with_lookups`` into row batches, each with all lookups for its shards."""
    partition_lookups, shard_lookups = [], []
    for batch in filter(len, batches):
        lookups = batch.filter(pc.invert(batch["is_row"]))
        if n_partition_lookups := np.searchsorted(lookups["shard"], 0):
            partition_lookups.append(lookups.slice(0, n_partition_lookups))
        shard_lookups.append(lookups.slice(n_partition_lookups))
        if len(rows := batch.filter(batch["is_row"])):
            yield rows, pa.Table.from_batches(partition_lookups + shard_lookups)
        carryover = (
            part.slice(np.searchsorted(part["shard"], batch["shard"][-1].as_py()))
            for part in shard_lookups
        )
        shard_lookups = [part for part in carryover if len(part)]


def _with_empty_arrays(df: DataFrame, other: DataFrame) -> DataFrame:
    """Add empty arrays for array columns only in ``other``. Long runs of null arrays are slow to send to Python."""
    arrays = {
        field.name: field.dataType
        for field in other.schema
        if isinstance(field.dataType, ArrayType)
    }
    return df.withColumns(
        {
            name: F.array().cast(dtype)
            for name, dtype in arrays.items()
            if name not in df.columns
        }
    )
