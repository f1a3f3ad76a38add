"""Pushdown predicates for the Parquet page index, so that small lookups read only a few pages of a sorted table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rootline.plans.checkpoints import SizedDataFrame, checkpoint
from rootline.plans.joins import restrict

MAX_PUSHDOWN_KEYS = 256

_MAX_RANGES = 32
_MIN_ROWS_PER_LOOKUP_KEY = 8


def any_of(conditions: Sequence[str]) -> str:
    """Combine SQL conditions into a balanced OR tree. A long ``IN`` list would prune pages only by its min and max."""
    if len(conditions) < 2:
        return conditions[0] if conditions else "false"
    mid = len(conditions) // 2
    return f"({any_of(conditions[:mid])} OR {any_of(conditions[mid:])})"


def fetch(
    df: DataFrame, lookup_keys: SizedDataFrame, *, may_skew: bool = False
) -> DataFrame:
    """Filter like ``restrict``, for a table sorted by the first key column. Small key sets are pushed down."""
    (key, key_type), *other_keys = lookup_keys.df.dtypes
    if lookup_keys.rows <= MAX_PUSHDOWN_KEYS and key_type == "string":
        hex_keys = {
            row[0] for row in lookup_keys.df.select(F.hex(key)).dropna().collect()
        }
        df = df.where(
            any_of([f"{key} = string(X'{hex_key}')" for hex_key in sorted(hex_keys)])
        )
        if not other_keys:
            return df
    return restrict(df, lookup_keys, may_skew=may_skew)


def should_prefilter(df: DataFrame, lookup_keys: SizedDataFrame) -> bool:
    """Return whether there are few enough lookup keys to justify filtering the table before the join."""
    return (
        lookup_keys.is_tiny or lookup_keys.rows * _MIN_ROWS_PER_LOOKUP_KEY <= df.count()
    )


def restrict_to_unique_keys(
    data: SizedDataFrame, unique_keys: SizedDataFrame
) -> DataFrame:
    """Filter like ``restrict``, for unique keys. Broadcast them only if tiny, or small and far fewer than the rows."""
    keys = unique_keys if unique_keys.is_tiny else checkpoint(unique_keys.df)
    should_broadcast = keys.is_tiny or (
        keys.is_small and keys.rows * _MIN_ROWS_PER_LOOKUP_KEY <= data.rows
    )
    # Avoid a semi join: Spark would push it below the projection and shuffle all of the projection's input columns.
    return data.df.join(
        F.broadcast(keys.df) if should_broadcast else keys.df.hint("merge"),
        keys.df.columns,
    )


def build_range_predicate(df: DataFrame, position_col: str) -> str:
    """Build a SQL predicate covering all log positions in ``df`` with a few ranges. Outliers get their own range."""
    low, high = df.agg(F.min(position_col), F.max(position_col)).first()
    if low is None:
        return "false"
    shift = ((high - low) // _MAX_RANGES).bit_length()
    ranges = (
        df.groupBy(F.shiftright(position_col, shift))
        .agg(F.min(position_col), F.max(position_col))
        .collect()
    )
    return any_of(
        [
            f"{position_col} BETWEEN {start}L AND {end}L"
            for _, start, end in sorted(ranges)
        ]
    )
