"""Propagate published lineages one level down using published child sets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rootline.functions.paths import breadcrumb, contains_node
from rootline.operators.changelog import latest_by_key
from rootline.plans import settings
from rootline.plans.checkpoints import SizedDataFrame, checkpoint
from rootline.plans.joins import lookup_join


def get_latest_lineage(lineage_log: DataFrame) -> DataFrame:
    """Return each node's latest published lineage as ``(id, seq, parents)``."""
    return latest_by_key(lineage_log, ["id"])


def get_latest_child_sets(child_set_log: DataFrame) -> DataFrame:
    """Return each parent's latest published child set, deduplicated and sorted, as ``(parent_id, children)``."""
    latest = latest_by_key(child_set_log, ["parent_id"])
    return latest.select(
        "parent_id", F.sort_array(F.array_distinct("children")).alias("children")
    )


def join_children_with_lineage(child_sets: DataFrame, lineage: DataFrame) -> DataFrame:
    """Return ``(id, parents, children)`` for each node that has both a lineage and a child set."""
    return lineage.select("id", "parents").join(
        child_sets.withColumnRenamed("parent_id", "id").hint("merge"), "id"
    )


def materialize_children_with_lineage(
    child_sets: DataFrame, lineage: DataFrame
) -> SizedDataFrame:
    """Checkpoint ``join_children_with_lineage``, recording the largest child count as the ``widest`` metric."""
    return checkpoint(
        join_children_with_lineage(child_sets, lineage),
        widest="coalesce(max(size(children)), 0)",
    )


def _split_large_child_sets(children_with_lineage: SizedDataFrame) -> DataFrame:
    """Split very large child sets into multiple rows so that separate tasks can explode them."""
    chunk_size = settings.get_hot_key_threshold(children_with_lineage.df.sparkSession)
    if children_with_lineage.metrics["widest"] <= chunk_size:
        return children_with_lineage.df
    chunk_starts = F.sequence(
        F.lit(1), F.greatest(F.size("children"), F.lit(1)), F.lit(chunk_size)
    )
    chunks = children_with_lineage.df.withColumn("start", F.explode(chunk_starts))
    return (
        chunks.withColumn("children", F.slice("children", "start", chunk_size))
        .repartition("id", "start")
        .drop("start")
    )


def propagate_to_children(children_with_lineage: SizedDataFrame) -> DataFrame:
    """Return each child's candidate lineage (its parent's lineage plus the parent) as ``(parent_id, id, parents)``.

    Parents that appear in their own lineage are skipped, so that a cycle cannot grow lineages indefinitely.
    """
    acyclic_parents = _split_large_child_sets(children_with_lineage).where(
        ~contains_node("parents", "id")
    )
    candidates = acyclic_parents.select(
        F.col("id").alias("parent_id"),
        breadcrumb("parents", "id").alias("parents"),
        "children",
    )
    return candidates.select("parent_id", F.explode("children").alias("id"), "parents")


def get_cyclic_parents(children_with_lineage: SizedDataFrame) -> DataFrame:
    """Return the cyclic parents that ``propagate_to_children`` skips, along with their children."""
    return children_with_lineage.df.where(contains_node("parents", "id"))


def filter_changed_lineage(
    candidates: DataFrame, stored_lineage: SizedDataFrame
) -> DataFrame:
    """Keep the candidates that are new or differ from the stored lineage, which is added as ``old_parents``."""
    joined = lookup_join(
        candidates,
        stored_lineage.select("id", F.col("parents").alias("old_parents")),
        ["id"],
    )
    return joined.where(~F.col("parents").eqNullSafe(F.col("old_parents")))
