"""The node table from which lineages, positions and cycles are all derived.

It has one row per node: ``id``, ``parent_id`` and ``since_seq``, the log position at which that parent
took effect. A parent that was referenced but never declared becomes a *placeholder* node: its parent
is ``__undefined__`` and its other edge columns are null.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rootline.functions.ids import is_valid_node_id, coalesce_to_undefined
from rootline.operators.changelog import EdgeHistory
from rootline.plans.checkpoints import SizedDataFrame
from rootline.plans.pruning import restrict_to_unique_keys


def build_node_table(
    edges: DataFrame, parent_refs: DataFrame | None = None, mark: str | None = None
) -> DataFrame:
    """Build nodes from one edge per ``child_id``, adding a placeholder for each missing parent.

    ``named`` has a ``parent_id`` column that holds at least the edges' parents. Passing all parents
    ever named keeps a placeholder after its last child has left. ``mark`` names a further column, which
    is true for those parents and null for all other nodes.
    """
    parents = (edges if parent_refs is None else parent_refs).select(
        F.col("parent_id").alias("id")
    )
    parents = parents.where(is_valid_node_id("id")).distinct()
    declared_nodes = edges.withColumnRenamed("child_id", "id")
    nodes = declared_nodes.join(
        parents.withColumn(mark, F.lit(True)) if mark else parents, "id", "full"
    )
    return nodes.withColumn("parent_id", coalesce_to_undefined("parent_id"))


def build_nodes_from_history(
    history: EdgeHistory, mark: str | None = None
) -> DataFrame:
    """Build the node table as of the end of an edge log."""
    return build_node_table(history.current_edges(), history.updates, mark)


def inner_nodes(nodes: SizedDataFrame, children: DataFrame | None = None) -> DataFrame:
    """Return the parents of ``children`` (default: all nodes). Leaves inherit their lineage and need no traversal."""
    parents = (
        (nodes.df if children is None else children)
        .select(F.col("parent_id").alias("id"))
        .distinct()
    )
    return restrict_to_unique_keys(nodes, nodes.bounding(parents))


def get_cycle_closing_edges(nodes: DataFrame) -> DataFrame:
    """Return the update that closed each cycle as a rejected row, given nodes with a ``cut_id`` column."""
    cuts = nodes.where(F.col("id") == F.col("cut_id"))
    return cuts.selectExpr(
        "since_seq AS seq", "id AS child_id", "parent_id", "'cycle' AS reason"
    )
