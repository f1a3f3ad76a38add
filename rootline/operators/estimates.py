"""Approximate aggregations using mergeable sketches with bounded state."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rootline.functions.ids import is_valid_node_id
from rootline.plans.checkpoints import checkpoint
from rootline.plans.joins import lookup_join


def find_hot_parents(edge_log: DataFrame, one_in: int = 1_000) -> DataFrame:
    """Return parents that appear in at least ``1 / one_in`` of the raw log rows with a non-null parent.

    A frequent-items sketch with ``2 * one_in`` counters per task finds candidates with no false negatives.
    A second scan counts the candidates exactly to remove false positives.
    """
    parent_ids = edge_log.select("parent_id").dropna()
    frequent_items = parent_ids.freqItems(["parent_id"], 0.5 / one_in)
    candidates = checkpoint(
        frequent_items.select(F.explode("parent_id_freqItems").alias("parent_id"))
    )
    flagged = lookup_join(
        parent_ids,
        candidates.select("parent_id", F.lit(True).alias("is_candidate")),
        ["parent_id"],
    )
    counts = flagged.groupBy(
        F.when(F.col("is_candidate"), F.col("parent_id")).alias("parent_id")
    ).count()
    counts = checkpoint(
        counts.withColumnRenamed("count", "approx_rows"),
        total="coalesce(sum(approx_rows), 0)",
    )
    return counts.df.dropna().where(
        F.col("approx_rows") * one_in >= counts.metrics["total"]
    )


def estimate_distinct_descendants(
    lineage_log: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate the number of distinct descendants ever published for each ancestor.

    A theta sketch retains the ``2 ** precision_bits`` smallest hashes. The estimate therefore depends
    only on the set of nodes, not on row order, duplicates or partitioning.
    """
    pairs = lineage_log.select(
        F.explode("parents").alias("ancestor_id"), F.xxhash64("id").alias("node")
    )
    estimate = F.theta_sketch_estimate(F.theta_sketch_agg("node", precision_bits))
    return (
        pairs.where(is_valid_node_id("ancestor_id"))
        .groupBy("ancestor_id")
        .agg(estimate.alias("approx_nodes"))
    )


def tenure_quantiles(
    durations: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of dwell time (``seconds``) per ``kind``, with a rank error of at most 0.01%."""
    quantiles = F.percentile_approx(
        "seconds", [percentile / 100 for percentile in percentiles], 10_000
    )
    per_kind = durations.groupBy("kind").agg(
        F.count("*").alias("n_stays"), quantiles.alias("approx_seconds")
    )
    labelled = per_kind.withColumn(
        "pct", F.lit(list(percentiles)).cast("array<bigint>")
    )
    exploded = labelled.select(
        "kind", "n_stays", F.inline(F.arrays_zip("pct", "approx_seconds"))
    )
    return exploded.select("kind", "pct", "n_stays", "approx_seconds")
