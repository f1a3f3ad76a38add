"""Edit activity metrics for the hierarchy: churn, flapping and update volume."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rootline.functions.clock import seconds_between, utc_date
from rootline.functions.ids import ROOT, UNDEFINED, is_valid_node_id
from rootline.operators.changelog import EdgeHistory, is_move
from rootline.operators.children import child_deltas
from rootline.operators.rollup import roll_up

ANOMALY_TYPES = ("bad_child", "self_parent", "detached", "null_parent")


def subtree_churn(history: EdgeHistory, lineage: DataFrame) -> DataFrame:
    """Aggregate ``n_updates``, ``n_moves`` and ``last_seq`` over the subtree of each non-leaf node."""
    edits = history.transitions().groupBy(F.col("child_id").alias("id"))
    edits = edits.agg(
        F.count("*").alias("n_updates"),
        F.count_if(is_move()).alias("n_moves"),
        F.max("seq").alias("last_seq"),
    )
    nodes = lineage.join(edits, "id", "left").withColumn("n_nodes", F.lit(1))
    totals = roll_up(
        nodes, n_nodes=F.sum, n_updates=F.sum, n_moves=F.sum, last_seq=F.max
    )
    return totals.where("n_nodes > 1").select("id", "n_updates", "n_moves", "last_seq")


def previous_parent() -> Column:
    """Return the parent before a move, or null for a child's first row."""
    return F.when(~F.col("is_first"), F.col("old_parent_id"))


def flapping_nodes(history: EdgeHistory) -> DataFrame:
    """Return children with at least one revert: a move back to the parent they had before the previous move."""
    moves = history.moves().select(
        "seq", "child_id", "new_parent_id", previous_parent().alias("left_id")
    )
    reverts = history.by_child.previous(moves, left_before="left_id").where(
        "new_parent_id = left_before"
    )
    revert_counts = reverts.groupBy("child_id").agg(F.count("*").alias("n_reverts"))
    totals = history.transitions().groupBy("child_id")
    totals = totals.agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_move()).alias("n_moves"),
        F.count_distinct("new_parent_id").alias("n_parents"),
    )
    flapping = totals.join(revert_counts.hint("merge"), "child_id")
    return flapping.select("child_id", "n_rows", "n_moves", "n_reverts", "n_parents")


def top_parents_by_child_count(moves: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the parents with the most children, with their rank (``place``) and add and remove counts."""
    deltas = child_deltas(moves).where(is_valid_node_id("parent_id"))
    delta_counts = deltas.groupBy("parent_id").agg(
        F.count_if("is_add").alias("n_added"),
        F.count_if(~F.col("is_add")).alias("n_removed"),
    )
    totals = delta_counts.withColumn(
        "n_children", F.col("n_added") - F.col("n_removed")
    ).where("n_children > 0")
    sort_order = [F.desc("n_children"), F.asc("parent_id")]
    rank = (
        F.row_number().over(Window.orderBy(*sort_order)).cast("bigint").alias("place")
    )
    return (
        totals.orderBy(*sort_order)
        .limit(top_n)
        .select("parent_id", rank, "n_children", "n_added", "n_removed")
    )


def dwell_times(history: EdgeHistory) -> DataFrame:
    """Return the ``seconds`` between a child's consecutive moves and its placement ``kind`` in that interval."""
    moves = history.moves().select("seq", "child_id", "old_parent_id", "sent_at")
    intervals = history.by_child.previous(moves, arrived_at="sent_at").dropna(
        subset="arrived_at"
    )
    parent = F.col("old_parent_id")
    kind = (
        F.when(parent == ROOT, "top_level")
        .when(parent == UNDEFINED, "detached")
        .otherwise("placed")
    )
    return intervals.select(
        kind.alias("kind"), seconds_between("arrived_at", "sent_at").alias("seconds")
    )


def classify_updates(edge_log: DataFrame) -> DataFrame:
    """Return each update's ``seq``, UTC ``sent_date`` and anomaly type (``suspicion``), if any."""
    anomaly_type = (
        F.when(~is_valid_node_id("child_id"), "bad_child")
        .when(F.col("parent_id") == F.col("child_id"), "self_parent")
        .when(F.col("parent_id") == UNDEFINED, "detached")
        .when(F.col("parent_id").isNull(), "null_parent")
    )
    return edge_log.select(
        "seq", utc_date("sent_at").alias("sent_date"), anomaly_type.alias("suspicion")
    )


def daily_counts(classified: DataFrame) -> DataFrame:
    """Count classified updates per day, in total and by anomaly type."""
    anomaly_counts = (
        F.count_if(F.col("suspicion") == kind).alias(f"n_{kind}")
        for kind in ANOMALY_TYPES
    )
    return classified.groupBy("sent_date").agg(
        F.count("*").alias("n_updates"), *anomaly_counts
    )
