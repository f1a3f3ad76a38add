"""Roll up measures to every ancestor."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rootline.functions.paths import path_to_node, detached_lineage
from rootline.plans.checkpoints import SizedDataFrame, checkpoint
from rootline.plans.joins import lookup_join
from rootline.plans.ordering import KeyedWindow
from rootline.plans.skew import find_hot_keys


def roll_up(nodes: DataFrame, **aggregations: Callable[[str], Column]) -> DataFrame:
    """Aggregate each named column of ``(id, parents, ...)`` rows over every node's subtree.

    Returns ``id``, its ``parent_id`` (null for the top node of a tree) and the measures. Aggregate facts to
    one row per node first. Ancestors shared by many nodes are partially aggregated before the shuffle.
    """
    paths = nodes.select(path_to_node("parents", "id").alias("chain"), *aggregations)
    exploded = paths.select("*", F.posexplode("chain").alias("level", "id"))
    parent = F.get("chain", F.col("level") - 1).alias("parent_id")
    return exploded.groupBy("id", parent).agg(
        *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
    )


def compute_distinct_count_weights(
    facts: DataFrame, lineage: SizedDataFrame, value_column: str
) -> DataFrame:
    """Convert ``(id, value)`` facts into ``(id, weight)`` rows whose sum over any subtree is its distinct count.

    When a value's nodes are sorted in preorder, those in the same subtree are consecutive. Each node gets
    weight 1, and the lowest common ancestor of each adjacent pair gets -1. An exact distinct count can then
    be rolled up as a sum, without generating any (value, ancestor) pairs.
    """
    non_null_facts = facts.select("id", value_column).dropna()
    hot_keys = find_hot_keys(non_null_facts, [value_column])
    if lineage.is_small and not hot_keys:
        # A broadcast join preserves partitioning, so the rows can be shuffled before their paths are added.
        non_null_facts = non_null_facts.repartition(value_column)
    with_paths = lookup_join(
        non_null_facts,
        lineage.select("id", path_to_node("parents", "id").alias("chain")),
        ["id"],
        "inner",
    )
    with_previous = KeyedWindow.of(
        with_paths, value_column, "chain", hot_keys
    ).previous(with_paths, earlier="chain")
    common_ancestor_sql = "try_element_at(array_intersect(chain, earlier), -1)"
    return with_previous.selectExpr(
        f"stack(2, id, 1, {common_ancestor_sql}, -1) AS (id, weight)"
    ).dropna()


def roll_up_sales(sales: DataFrame, lineage: DataFrame) -> DataFrame:
    """Aggregate ``(id, order_id, amount)`` rows into ``n_lines``, ``n_orders`` and ``revenue`` per subtree.

    An order is counted once per ancestor. Sales for ids without a lineage are excluded.
    """
    checkpointed_lineage = checkpoint(lineage)
    sales_by_node = sales.groupBy("id").agg(
        F.count("*").alias("n_lines"), F.sum("amount").alias("revenue")
    )
    order_weights = (
        compute_distinct_count_weights(sales, checkpointed_lineage, "order_id")
        .groupBy("id")
        .agg(F.sum("weight").alias("n_orders"))
    )
    node_measures = checkpointed_lineage.df.join(
        sales_by_node.hint("merge"), "id", "left"
    ).join(order_weights, "id", "full")
    # A common ancestor with no lineage row of its own is a missing parent.
    node_measures = node_measures.withColumn(
        "parents", F.coalesce("parents", detached_lineage())
    ).fillna(0, "n_orders")
    totals = roll_up(node_measures, n_lines=F.sum, n_orders=F.sum, revenue=F.sum)
    return totals.where("n_lines > 0").drop("parent_id")


def with_parent_share(
    totals: DataFrame, measure: str, output_column: str = "parent_share"
) -> DataFrame:
    """Add each rolled-up node's share of its parent's measure, or null for the top node of a tree."""
    checkpointed_totals = checkpoint(totals)
    parent_totals = checkpointed_totals.select(
        F.col("id").alias("parent_id"), F.col(measure).alias("_whole")
    )
    share = F.try_divide(measure, "_whole").alias(output_column)
    return lookup_join(checkpointed_totals.df, parent_totals, ["parent_id"]).select(
        *totals.columns, share
    )
