"""Recover a consistent hierarchy from published outputs when the source log is unavailable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rootline.functions.ids import is_valid_node_id
from rootline.functions.paths import direct_parent
from rootline.operators.changelog import latest_by_key, normalize
from rootline.operators.lineage import resolve_nodes
from rootline.operators.nodes import build_node_table
from rootline.plans.checkpoints import checkpoint


def rebuild_from_moves(published_moves: DataFrame) -> DataFrame:
    """Rebuild resolved nodes from each child's latest published move, which is all that compaction retains."""
    moves = published_moves.where(is_valid_node_id("child_id"))
    updates = normalize(
        moves.select("seq", "child_id", F.col("new_parent_id").alias("parent_id"))
    )
    edges = latest_by_key(updates, ["child_id"]).selectExpr(
        "child_id", "parent_id", "seq AS since_seq", "seq AS last_seq", "is_self_parent"
    )
    parent_refs = moves.select(
        F.explode(F.array("old_parent_id", "new_parent_id")).alias("parent_id")
    )
    return resolve_nodes(checkpoint(build_node_table(edges, parent_refs))).nodes


def compute_lineage_corrections(stored_lineage: DataFrame) -> DataFrame:
    """Return ``(id, old_parents, parents)`` where a stored lineage is missing or inconsistent with the others.

    Only the last element of ``parents`` in each ``(id, seq, parents)`` row is trusted, as the node's direct parent.
    """
    edges = stored_lineage.select(
        F.col("id").alias("child_id"),
        direct_parent("parents").alias("parent_id"),
        F.col("seq").alias("since_seq"),
        F.col("parents").alias("old_parents"),
    )
    resolved = resolve_nodes(checkpoint(build_node_table(normalize(edges)))).nodes
    return resolved.where(~F.col("parents").eqNullSafe(F.col("old_parents"))).select(
        "id", "old_parents", "parents"
    )
