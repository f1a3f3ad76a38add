"""Ordered window functions that stay parallel under key skew.

Non-hot keys use a regular window. A hot key is range-partitioned on the ordering column, each range
is windowed separately, and one summary row per range propagates values across range boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rootline.plans import settings
from rootline.plans.checkpoints import SizedDataFrame, checkpoint
from rootline.plans.skew import HotKeys, find_hot_keys

_SAMPLE_ROWS_PER_RANGE = 16


def compute_range_boundaries(df: DataFrame, column: str, n_ranges: int) -> list[int]:
    """Return ascending boundaries that split a numeric column into at most ``n_ranges`` similarly sized ranges."""
    if n_ranges < 2:
        return []
    percentiles = [i / n_ranges for i in range(1, n_ranges)]
    boundaries = df.agg(
        F.percentile_approx(column, percentiles, _SAMPLE_ROWS_PER_RANGE * n_ranges)
    ).first()[0]
    return sorted(set(boundaries or []))


def range_index(column: str, boundaries: Sequence) -> Column:
    """Return the number of ascending boundaries at or below the column's value, using binary search."""
    if not boundaries:
        return F.lit(0)
    bounds = F.lit(list(boundaries))
    strides = F.lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])

    def make_state(value: Column, index: Column) -> Column:
        return F.struct(value.alias("value"), index.alias("passed"))

    def advance(state: Column, stride: Column) -> Column:
        value, index = state["value"], state["passed"]
        return make_state(
            value,
            index
            + F.when(
                F.try_element_at(bounds, index + stride) <= value, stride
            ).otherwise(0),
        )

    # Keep the value in the accumulator: Spark 4.1 can infer invalid filters from a lambda that captures a column.
    return F.aggregate(strides, make_state(F.col(column), F.lit(0)), advance)["passed"]


def with_global_running_total(
    df: DataFrame, order: str, output_col: str, value: Column
) -> DataFrame:
    """Add an inclusive running total of an integer value over all rows, ordered by a unique numeric column.

    Only one sum per range is collected to the driver.
    """
    boundaries = compute_range_boundaries(
        df, order, settings.get_hot_key_split_count(df.sparkSession)
    )
    ranged_df = df.withColumn("_range", range_index(order, boundaries))
    range_sums = dict(ranged_df.groupBy("_range").agg(F.sum(value)).collect())
    offsets = list(
        accumulate((range_sums.get(i, 0) for i in range(len(boundaries))), initial=0)
    )
    return ranged_df.withColumn(
        output_col,
        F.get(F.lit(offsets), "_range") + _running_sum(value, order, "_range"),
    ).drop("_range")


@dataclass(frozen=True)
class KeyedWindow:
    """A skew-aware window partitioned by a non-null key and ordered by one column.

    An instance can be reused for any DataFrame with those columns. The range boundaries (``cuts``)
    affect performance only, never results.
    """

    key: str
    order: str
    hot: HotKeys
    cuts: Sequence = ()
    has_hot_copies: bool = False

    @classmethod
    def of(
        cls,
        data: DataFrame | SizedDataFrame,
        key: str,
        order: str,
        hot_keys: HotKeys | None = None,
    ) -> KeyedWindow:
        """Build a window, detecting hot keys unless provided and sampling their rows to choose range boundaries."""
        hot_keys = find_hot_keys(data, [key]) if hot_keys is None else hot_keys
        if not hot_keys:
            return cls(key, order, hot_keys)
        df = data.df if isinstance(data, SizedDataFrame) else data
        sample_size = _SAMPLE_ROWS_PER_RANGE * settings.get_hot_key_split_count(
            df.sparkSession
        )
        sample_df = (
            df.where(hot_keys.match([key]))
            .select(order)
            .sample(min(1.0, sample_size / hot_keys.rows), seed=1)
        )
        values = sorted(row[0] for row in sample_df.collect())
        candidates = values[
            1 :: 1 + len(values) * _SAMPLE_ROWS_PER_RANGE // sample_size
        ]
        boundaries = [value for value, _ in groupby(candidates)]
        # A value that fills more than one range cannot be split, so its rows are deduplicated before the shuffle.
        return cls(
            key,
            order,
            hot_keys,
            boundaries,
            has_hot_copies=len(boundaries) < len(candidates),
        )

    def previous(self, df: DataFrame, **source_cols: str) -> DataFrame:
        """Add each ``name=source`` column from the key's previous row (lag), or null for its first row.

        Rows with the same key and ordering value are treated as duplicates and returned once.
        """
        return self._neighbour(df, source_cols, F.lag, F.max_by)

    def following(self, df: DataFrame, **source_cols: str) -> DataFrame:
        """Add columns like ``previous``, but from the key's next row (lead)."""
        return self._neighbour(df, source_cols, F.lead, F.min_by)

    def running_total(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add an inclusive running total of a non-null value for each key. Rows must be distinct."""
        non_hot_df = self._ordinary_rows(df).withColumn(
            output_col, _running_sum(value, self.order, self.key)
        )
        if not self.hot:
            return non_hot_df
        hot_df = self._hot_rows(df)
        windowed_df = hot_df.withColumn(
            output_col, _running_sum(value, self.order, self.key, "_range")
        )
        joined_df = self._with_carried(windowed_df, hot_df, F.sum(value), F.sum)
        total = F.col(output_col) + F.col("_carried") - F.col("_summary")
        return non_hot_df.unionByName(
            joined_df.withColumn(output_col, total).select(non_hot_df.columns)
        )

    def _neighbour(
        self,
        df: DataFrame,
        source_cols: dict[str, str],
        shift_fn: Callable,
        boundary_agg: Callable,
    ) -> DataFrame:
        """Shift columns by one row; ``boundary_agg`` selects the row propagated to the adjacent range."""

        def shift_within_partition(
            input_df: DataFrame, *partition_cols: str
        ) -> DataFrame:
            window = Window.partitionBy(*partition_cols).orderBy(self.order)
            shift_cols = {**source_cols, "_neighbour": self.order}
            shifted_df = input_df.withColumns(
                {
                    name: shift_fn(source).over(window)
                    for name, source in shift_cols.items()
                }
            )
            return shifted_df.where(~F.col("_neighbour").eqNullSafe(F.col(self.order)))

        non_hot_df = shift_within_partition(self._ordinary_rows(df), self.key).drop(
            "_neighbour"
        )
        if not self.hot:
            return non_hot_df
        hot_df = self._hot_rows(df, merge_copies=self.has_hot_copies)
        values = F.struct(
            *(F.col(source).alias(name) for name, source in source_cols.items())
        )
        joined_df = self._with_carried(
            shift_within_partition(hot_df, self.key, "_range"),
            hot_df,
            boundary_agg(values, self.order),
            shift_fn,
        )
        at_boundary = F.col("_neighbour").isNull()
        filled_cols = {
            name: F.when(at_boundary, F.col("_carried")[name]).otherwise(F.col(name))
            for name in source_cols
        }
        return non_hot_df.unionByName(
            joined_df.withColumns(filled_cols).select(non_hot_df.columns)
        )

    def _ordinary_rows(self, df: DataFrame) -> DataFrame:
        return df.where(~self.hot.match([self.key])) if self.hot else df

    def _hot_rows(self, df: DataFrame, merge_copies: bool = False) -> DataFrame:
        """Return the hot-key rows with their ``_range``, checkpointed because they are read twice."""
        hot_df = df.where(self.hot.match([self.key]))
        hot_df = hot_df.distinct() if merge_copies else hot_df
        return checkpoint(
            hot_df.withColumn("_range", range_index(self.order, self.cuts))
        ).df

    def _with_carried(
        self,
        windowed_df: DataFrame,
        hot_df: DataFrame,
        summary: Column,
        window_fn: Callable,
    ) -> DataFrame:
        """Add each range's ``_summary`` and, as ``_carried``, ``window_fn`` applied over its key's summaries."""
        summary_df = hot_df.groupBy(self.key, "_range").agg(summary.alias("_summary"))
        cross_range_window = Window.partitionBy(self.key).orderBy("_range")
        carryover_df = summary_df.withColumn(
            "_carried", window_fn("_summary").over(cross_range_window)
        )
        return windowed_df.join(carryover_df.hint("merge"), [self.key, "_range"])


def _running_sum(value: Column, order: str, *partition_cols: str) -> Column:
    window = Window.partitionBy(*partition_cols).orderBy(order)
    return F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
