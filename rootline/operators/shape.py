"""Reshape and profile a resolved hierarchy, given as ``(id, parents)`` rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rootline.functions.ids import ROOT, coalesce_to_root
from rootline.functions.paths import (
    ancestors,
    breadcrumb,
    path_to_node,
    direct_parent,
    is_rooted,
    array_length,
    path_text,
    top_ancestor,
)
from rootline.operators.rollup import roll_up
from rootline.plans.checkpoints import checkpoint
from rootline.plans.joins import lookup_join
from rootline.plans.ordering import KeyedWindow


def compute_subtree_sizes(lineage: DataFrame) -> DataFrame:
    """Compute each node's ``n_children``, ``n_descendants``, ``n_leaves`` and ``height``.

    Siblings share a lineage and are aggregated first, so ancestors are exploded once per sibling group.
    """
    sibling_counts = lineage.groupBy("parents").agg(F.count("*").alias("n"))
    ancestor_rows = sibling_counts.select(
        "n", F.posexplode(F.reverse(ancestors("parents"))).alias("gap", "id")
    )
    self_rows = lineage.select(F.lit(0).alias("n"), F.lit(-1).alias("gap"), "id")
    # Each sibling group below the direct children corresponds to one non-leaf descendant: its parent.
    return (
        ancestor_rows.unionByName(self_rows)
        .groupBy("id")
        .agg(
            F.sum(F.when(F.col("gap") == 0, F.col("n")).otherwise(0)).alias(
                "n_children"
            ),
            F.sum("n").alias("n_descendants"),
            (F.sum("n") - F.count_if(F.col("gap") > 0)).alias("n_leaves"),
            (F.max("gap") + 1).cast("bigint").alias("height"),
        )
    )


def extract_subtree(lineage: DataFrame, top_id: str) -> DataFrame:
    """Return the subtree rooted at ``top_id`` as a standalone hierarchy of ``(id, parent_id, parents)`` rows."""
    ancestor_ids = ancestors("parents")
    top_position = F.array_position(breadcrumb(ancestor_ids, "id"), top_id).cast("int")
    subtree = lineage.where(top_position > 0).select(
        "id", F.slice(ancestor_ids, top_position, F.size(ancestor_ids)).alias("parents")
    )
    return subtree.select("id", direct_parent("parents").alias("parent_id"), "parents")


def flatten_levels(lineage: DataFrame, n_levels: int = 5) -> DataFrame:
    """Build a dimension table with ``level_1`` to ``level_n``, the remaining path in ``deeper``, and flags."""
    if n_levels < 1:
        raise ValueError("n_levels must be at least 1")
    internal_nodes = lineage.select(
        direct_parent("parents").alias("id"), F.lit(True).alias("has_children")
    ).distinct()
    nodes = lineage.join(internal_nodes, "id", "left").withColumn(
        "chain", path_to_node("parents", "id")
    )
    remaining_path = F.slice("chain", n_levels + 1, F.size("chain"))
    return nodes.select(
        "id",
        *(
            F.get("chain", level).alias(f"level_{level + 1}")
            for level in range(n_levels)
        ),
        F.when(array_length("chain") > n_levels, path_text(remaining_path)).alias(
            "deeper"
        ),
        F.col("has_children").isNull().alias("is_leaf"),
        is_rooted("parents").alias("is_rooted"),
    )


def compute_nested_set_numbers(lineage: DataFrame) -> DataFrame:
    """Return nested set numbers ``(id, top_id, lft, rgt)`` for each tree, depth first with siblings in id order.

    No traversal is needed. A node's ``lft`` is its parent's plus one, plus two for every node in its
    preceding siblings' subtrees, so it equals the sum of those offsets along the node's path.
    """
    sizes = roll_up(lineage.withColumn("size", F.lit(1)), size=F.sum)
    sizes = checkpoint(sizes.withColumn("parent_id", coalesce_to_root("parent_id")))
    running_totals = KeyedWindow.of(sizes, "parent_id", "id").running_total(
        sizes.df, "through", F.col("size")
    )
    offset = F.when(F.col("parent_id") == ROOT, 1).otherwise(
        1 + 2 * (F.col("through") - F.col("size"))
    )
    offsets = sizes.bounding(
        running_totals.select(
            F.col("id").alias("step_id"), offset.alias("offset"), "size"
        )
    )

    path_steps = lineage.select(
        "id",
        top_ancestor("parents", "id").alias("top_id"),
        F.explode(path_to_node("parents", "id")).alias("step_id"),
    )
    subtree_size = F.max(F.when(F.col("step_id") == F.col("id"), F.col("size")))
    return (
        lookup_join(path_steps, offsets, ["step_id"], "inner")
        .groupBy("id", "top_id")
        .agg(
            F.sum("offset").alias("lft"),
            (F.sum("offset") + 2 * subtree_size - 1).alias("rgt"),
        )
    )


def profile_hierarchy(positions: DataFrame) -> DataFrame:
    """Compute node counts, leaf counts and fan-out per ``(is_rooted, depth)`` from ``tree_positions``."""
    parent = F.when(F.col("depth") > 0, F.col("parent_id"))
    sibling_counts = positions.groupBy("is_rooted", "depth", parent).agg(
        F.count("*").alias("n")
    )
    null_bigint = F.lit(None).cast("bigint")
    as_nodes = F.struct(
        "depth", F.col("n").alias("nodes"), null_bigint.alias("children")
    )
    as_children = F.struct(
        (F.col("depth") - 1).alias("depth"),
        null_bigint.alias("nodes"),
        F.col("n").alias("children"),
    )
    levels = sibling_counts.select(
        "is_rooted", F.inline(F.array(as_nodes, as_children))
    ).where("depth >= 0")
    return levels.groupBy("is_rooted", "depth").agg(
        F.sum("nodes").alias("n_nodes"),
        (F.sum("nodes") - F.count("children")).alias("n_leaves"),
        F.coalesce(F.max("children"), F.lit(0)).alias("max_children"),
        F.avg("children").alias("mean_children"),
    )
