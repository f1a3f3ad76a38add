"""Detection of hot keys that would overload a single task.

Counts are estimates and only affect how work is partitioned. Every row is processed either way.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rootline.plans import settings
from rootline.plans.checkpoints import SizedDataFrame

_SAMPLE_ROWS_PER_HOT_KEY = 50


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the hot keys and their estimated total row count."""

    hashes: tuple[int, ...] = ()
    rows: int = 0

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def match(self, key_cols: Sequence[str]) -> Column:
        """Return a non-null boolean column indicating whether the row's key is hot."""
        return F.xxhash64(*key_cols).isin(*self.hashes)


def find_hot_keys(data: DataFrame | SizedDataFrame, key_cols: Sequence[str]) -> HotKeys:
    """Find keys whose estimated row count reaches both the hot-key threshold and the average per shuffle task."""
    df = data.df if isinstance(data, SizedDataFrame) else data
    min_rows = settings.get_hot_key_threshold(df.sparkSession)
    if isinstance(data, SizedDataFrame) and data.rows < min_rows:
        return HotKeys()
    max_hot_keys = settings.get_max_hot_keys(df.sparkSession)
    fraction = min(1.0, _SAMPLE_ROWS_PER_HOT_KEY / min_rows)
    sample_df = (
        df.select(*key_cols)
        .sample(fraction, seed=0)
        .select(F.xxhash64(*key_cols).alias("key"))
    )
    # The rollup adds a grand total row with a null key.
    estimates_df = (
        sample_df.rollup("key")
        .agg((F.count("*") / fraction).alias("rows"))
        .where(F.col("rows") >= min_rows)
    )
    top_keys_df = estimates_df.orderBy(F.desc("rows"), "key").limit(max_hot_keys + 1)
    counts = dict(top_keys_df.agg(F.collect_list(F.struct("key", "rows"))).first()[0])
    threshold = counts.pop(None, 0) / max_hot_keys
    hot_key_counts = {key: count for key, count in counts.items() if count >= threshold}
    return HotKeys(tuple(hot_key_counts), int(sum(hot_key_counts.values())))
