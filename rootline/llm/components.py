"""Distributed connected components using iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rootline.operators.climbing import extend_walks
from rootline.plans.checkpoints import SizedDataFrame, checkpoint
from rootline.plans.joins import lookup_join

_EXTEND_TO_ROOT = {"up": "next_up", "top": "coalesce(next_top, top)"}


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each node in the ``(a, b)`` edge list with the minimum id in its component, as ``(id, top)``.

    Each iteration points every node to the minimum of itself and its neighbours, then contracts each resulting
    tree to its root. Every two iterations at least halve the node count. Nodes with only self-loops are omitted.
    """
    root_mappings: list[SizedDataFrame] = []
    edges = _distinct_edges(pairs)
    while edges.rows:
        roots = _find_tree_roots(edges)
        root_mappings.append(roots)
        contracted = edges.df
        for endpoint in ("a", "b"):
            joined = lookup_join(
                contracted,
                roots.select(F.col("id").alias(endpoint), "top"),
                [endpoint],
                skewed_like=edges.df,
            )
            contracted = joined.withColumn(endpoint, F.col("top")).drop("top")
        edges = _distinct_edges(contracted)

    if not root_mappings:
        return edges.df.toDF("id", "top")
    labels = root_mappings.pop()
    while root_mappings:
        final_labels = labels.select(
            F.col("id").alias("top"), F.col("top").alias("final")
        )
        relabelled = lookup_join(root_mappings.pop().df, final_labels, ["top"])
        labels = checkpoint(
            relabelled.select("id", F.coalesce("final", "top").alias("top"))
        )
    return labels.df


def _distinct_edges(pairs: DataFrame) -> SizedDataFrame:
    normalized = pairs.where("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return checkpoint(normalized.distinct(), as_table=True)


def _find_tree_roots(edges: SizedDataFrame) -> SizedDataFrame:
    parents = (
        edges.df.select(F.explode(F.array("a", "b")).alias("id"), "a")
        .groupBy("id")
        .agg(F.min("a").alias("top"))
    )
    walks = parents.withColumn("up", F.nullif("top", "id"))
    return extend_walks(checkpoint(walks), _EXTEND_TO_ROOT).select("id", "top")
