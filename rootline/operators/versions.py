"""A keyed table stored as successive row versions."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rootline.operators.changelog import latest_by_key
from rootline.plans.checkpoints import SizedDataFrame, checkpoint
from rootline.plans.joins import lookup_join
from rootline.plans.pruning import fetch, should_prefilter


@dataclass(frozen=True)
class VersionedRows:
    """Versioned rows, where the highest ``batch_id`` per key is current. ``held`` is the cache set by ``held_for``.

    ``is_unique`` means that no key has more than one version, so deduplication can be skipped.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    held: DataFrame | None = None
    is_unique: bool = False

    def latest(self) -> DataFrame:
        """Return the latest version of every key. Keys have few versions, so map-side aggregation would save little."""
        return self._last_among(self.rows.repartition(*self.keys))

    def latest_in_place(self) -> DataFrame:
        """Like ``latest``, for wide rows that are read repeatedly. Shuffles the keys and filters rows with a bitmap."""
        indexed_rows = checkpoint(
            self.rows.withColumn("_place", F.monotonically_increasing_id())
        ).df
        latest_row_ids = indexed_rows.groupBy(*self.keys).agg(
            F.max_by("_place", "batch_id").alias("_place")
        )
        word_index = F.shiftright("_place", 6).alias("_word")
        bit_mask = F.expr("shiftleft(1L, int(_place & 63))")
        bitmap = checkpoint(
            latest_row_ids.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_kept"))
        )
        with_bitmap = lookup_join(
            indexed_rows.select("*", word_index), bitmap, ["_word"], "inner"
        )
        rows = with_bitmap.where(F.col("_kept").bitwiseAND(bit_mask) != 0).select(
            self.rows.columns
        )
        return rows if bitmap.is_small else checkpoint(rows).df

    def latest_of(self, lookup_keys: SizedDataFrame) -> DataFrame:
        """Return the latest version of the given keys, filtering first so that only those are shuffled."""
        return self._last_among(fetch(self.rows, lookup_keys))

    def covering(self, lookup_keys: SizedDataFrame) -> DataFrame:
        """Return the latest version of at least the given keys, for use in a join that drops any others."""
        if self.held is not None:
            return self.held
        return (
            self.latest_of(lookup_keys)
            if should_prefilter(self.rows, lookup_keys)
            else self.latest()
        )

    @contextmanager
    def held_for(self, batch: SizedDataFrame) -> Iterator[VersionedRows]:
        """Cache the latest rows if the batch is close to the table in size, so the block's joins share one shuffle."""
        if should_prefilter(self.rows, batch):
            yield self
            return
        # Unlike a checkpoint, a cache preserves partitioning. Lost partitions are recomputed from the table.
        cached = self.latest().persist(StorageLevel.DISK_ONLY)
        try:
            cached.count()
            yield replace(self, held=cached)
        finally:
            cached.unpersist()

    def superseding(
        self, incoming: SizedDataFrame, *position_columns: str
    ) -> DataFrame:
        """Return each key's latest incoming row by ``position_columns``, if it is newer than the stored row.

        The stored row's values are included in the ``replaced`` struct, which is null for a new key.
        """
        latest_incoming = latest_by_key(
            incoming.df, self.keys, F.struct(*position_columns)
        )
        stored = self.latest_of(incoming.select(*self.keys))
        stored_values = F.struct(
            *(name for name in stored.columns if name not in self.keys)
        ).alias("replaced")
        joined = latest_incoming.join(
            stored.select(*self.keys, stored_values).hint("merge"),
            list(self.keys),
            "left",
        )
        stored_position = F.struct(
            *(F.col("replaced")[name].alias(name) for name in position_columns)
        )
        return joined.where(
            F.col("replaced").isNull() | (F.struct(*position_columns) > stored_position)
        )

    def increased_by(self, deltas: SizedDataFrame) -> DataFrame:
        """Add ``deltas`` to the stored counts and return the updated rows. All value columns must be counts."""
        current_counts = self.latest_of(deltas.select(*self.keys)).drop("batch_id")
        sums = (
            F.sum(name).alias(name)
            for name in current_counts.columns
            if name not in self.keys
        )
        return current_counts.unionByName(deltas.df).groupBy(*self.keys).agg(*sums)

    def _last_among(self, rows: DataFrame) -> DataFrame:
        if self.is_unique:
            return rows.select(
                *self.keys, *(name for name in rows.columns if name not in self.keys)
            )
        return latest_by_key(rows, self.keys, "batch_id")
