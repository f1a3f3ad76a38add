"""The closure (bridge) table of all ancestor-descendant pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rootline.functions.ids import is_valid_node_id
from rootline.functions.paths import path_to_node, direct_parent, array_length


def ancestor_closure(lineage: DataFrame) -> DataFrame:
    """Pair each node with itself and each of its ancestors, as ``(ancestor_id, id, distance)``."""
    ancestors = F.posexplode(F.reverse(path_to_node("parents", "id"))).alias(
        "distance", "ancestor_id"
    )
    return lineage.select("id", ancestors).select(
        "ancestor_id", "id", F.col("distance").cast("bigint")
    )


def closure_changes(lineage_changes: DataFrame) -> DataFrame:
    """Return the closure rows to insert, delete or update, with ``old_distance`` and ``distance``.

    A node's rows depend only on its own old and new lineage, so no join or shuffle is needed.
    """
    distances = F.map_zip_with(
        _distances("old_parents"),
        _distances("parents"),
        lambda _, old, new: F.struct(old.alias("old_distance"), new.alias("distance")),
    )
    pairs = lineage_changes.select(
        "id", F.explode(distances).alias("ancestor_id", "change")
    )
    old = F.col("change.old_distance")
    new = F.col("change.distance")
    action = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return pairs.where(~old.eqNullSafe(new)).select(
        "ancestor_id", "id", action.alias("action"), "change.*"
    )


def descendant_count_changes(lineage_changes: DataFrame) -> DataFrame:
    """Return the net change in ``n_descendants`` and ``n_children`` for each ancestor whose counts changed."""
    signed_paths = lineage_changes.selectExpr(
        "stack(2, -1, old_parents, 1, parents) AS (sign, parents)"
    )
    ancestor = F.explode(F.array_distinct("parents")).alias("ancestor_id")
    pairs = signed_paths.select(
        "sign", direct_parent("parents").alias("parent_id"), ancestor
    ).where(is_valid_node_id("ancestor_id"))
    child_delta = F.when(
        F.col("ancestor_id") == F.col("parent_id"), F.col("sign")
    ).otherwise(0)
    deltas = pairs.groupBy("ancestor_id").agg(
        F.sum("sign").alias("n_descendants"), F.sum(child_delta).alias("n_children")
    )
    return deltas.where("n_descendants != 0 OR n_children != 0")


def _distances(parents: str) -> Column:
    """Map the node and each of its ancestors to its distance from the node. A null lineage gives an empty map."""
    path = path_to_node(parents, "id")
    distances = F.map_from_arrays(path, F.sequence(array_length(path) - 1, F.lit(0)))
    return F.coalesce(distances, F.create_map().cast("map<string, bigint>"))
