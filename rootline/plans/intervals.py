"""Range joins between log intervals and the overlapping versions of the same key.

Intervals are half-open, ``[from_seq, to_seq)``, and a null ``to_seq`` means no upper bound.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rootline.plans import settings
from rootline.plans.checkpoints import SizedDataFrame, checkpoint
from rootline.plans.joins import lookup_join

_MAX_VERSIONS_SCANNED = 1_024
_BINS_PER_SCAN = 8


def prepare_interval_join(
    versions: SizedDataFrame, key: str
) -> Callable[[DataFrame], DataFrame]:
    """Prepare a left join of ``(key, from_seq, to_seq)`` rows to ``(key, next_from_seq, next_to_seq)``.

    A row that overlaps any version of its key must start inside one of them.

    Joining on the key alone compares each row with every version of its key. That is fine for a few
    versions, so only keys with many have their history split into bins: both sides are replicated to
    the bins they cover, and each pair is kept only in the bin where its overlap starts.
    """
    overlap_start = F.greatest("from_seq", "next_from_seq")
    overlaps = F.coalesce(overlap_start < F.least("to_seq", "next_to_seq"), F.lit(True))
    bin_specs = _build_bin_specs(versions, key)
    if not bin_specs.rows:
        return lambda df: lookup_join(df, versions, [key], condition=overlaps)

    exploded_versions = _explode_bins(
        versions.df, bin_specs, key, "next_from_seq", "next_to_seq"
    )
    binned_versions = checkpoint(exploded_versions.drop("_grid"), as_table=True)
    overlap_starts_in_bin = overlaps & (_bin_index(overlap_start) == F.col("_cell"))

    def join(df: DataFrame) -> DataFrame:
        binned_rows = _explode_bins(df, bin_specs, key, "from_seq", "to_seq")
        joined = lookup_join(
            binned_rows,
            binned_versions,
            [key, "_cell"],
            condition=overlap_starts_in_bin,
        )
        # Keep each unmatched row only once, in its first bin.
        is_first_bin = _bin_index(F.col("from_seq")) == F.col("_cell")
        return joined.where(F.col("next_from_seq").isNotNull() | is_first_bin).drop(
            "_grid", "_cell"
        )

    return join


def _build_bin_specs(versions: SizedDataFrame, key: str) -> SizedDataFrame:
    """Return the range of version start positions and the bin count for each key with many versions."""
    max_versions = min(
        _MAX_VERSIONS_SCANNED, settings.get_hot_key_threshold(versions.df.sparkSession)
    )
    bin_spec = F.struct(
        F.min("next_from_seq").cast("double").alias("low"),
        F.max("next_from_seq").cast("double").alias("high"),
        F.ceil(F.count("*") * _BINS_PER_SCAN / max_versions).alias("n_cells"),
    )
    bin_specs = versions.df.groupBy(key).agg(bin_spec.alias("_grid"))
    return checkpoint(bin_specs.where(F.col("_grid.n_cells") > _BINS_PER_SCAN))


def _bin_index(seq: Column) -> Column:
    """Return the bin index of a log position: the last bin for an open end, and 0 for an unbinned key."""
    low, high, n_bins = (
        F.col(f"_grid.{field_name}") for field_name in ("low", "high", "n_cells")
    )
    fraction = F.try_divide(
        F.greatest(F.least(seq.cast("double"), high), low) - low, high - low
    )
    return F.coalesce(F.floor(fraction * n_bins), F.lit(0))


def _explode_bins(
    df: DataFrame,
    bin_specs: SizedDataFrame,
    key: str,
    start_column: str,
    end_column: str,
) -> DataFrame:
    covered_bins = F.sequence(
        _bin_index(F.col(start_column)), _bin_index(F.col(end_column))
    )
    return lookup_join(df, bin_specs, [key]).withColumn(
        "_cell", F.explode(covered_bins)
    )
