"""Consistency checks within and across published moves, child sets and lineages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rootline.functions.ids import (
    ROOT,
    UNDEFINED,
    is_valid_node_id,
    coalesce_to_undefined,
)
from rootline.functions.paths import breadcrumb, direct_parent, contains_node
from rootline.operators.children import with_default_parents
from rootline.plans.checkpoints import SizedDataFrame
from rootline.plans.joins import lookup_join
from rootline.plans.ordering import KeyedWindow


def find_lineage_faults(lineage: SizedDataFrame) -> DataFrame:
    """Validate ``(id, seq, parents)`` rows and return ``(id, seq, parent_id, fault)`` for each invalid lineage.

    ``fault`` is the first match among ``own_id``, ``misplaced_reserved``, ``parent_unpublished`` and
    ``stale``. A lineage is stale if it differs from the parent's lineage with the parent appended.
    """
    nodes = lineage.df.withColumn("parent_id", direct_parent("parents"))
    parent_paths = lineage.select(
        F.col("id").alias("parent_id"), F.col("parents").alias("above")
    )
    path_tail = F.slice("parents", 2, F.size("parents"))
    has_parent = is_valid_node_id("parent_id")
    fault = (
        F.when(contains_node("parents", "id"), "own_id")
        .when(
            F.array_contains("parents", ROOT) | F.array_contains(path_tail, UNDEFINED),
            "misplaced_reserved",
        )
        .when(has_parent & F.col("above").isNull(), "parent_unpublished")
        .when(
            has_parent & (breadcrumb("above", "parent_id") != F.col("parents")), "stale"
        )
    )
    checked = lookup_join(nodes, parent_paths, ["parent_id"]).select(
        "id", "seq", "parent_id", fault.alias("fault")
    )
    return checked.dropna(subset="fault")


def find_child_set_conflicts(child_sets: DataFrame, lineage: DataFrame) -> DataFrame:
    """Return nodes whose child sets conflict with their lineage: ``several_sets``, ``no_set`` or ``other_parent``."""
    members = child_sets.where(is_valid_node_id("parent_id")).select(
        F.explode("children").alias("id"), "parent_id"
    )
    set_counts = members.groupBy("id").agg(
        F.count("*").alias("n_sets"), F.min("parent_id").alias("set_parent_id")
    )
    edges = lineage.select("id", direct_parent("parents").alias("lineage_parent_id"))
    joined = set_counts.join(
        edges.where(is_valid_node_id("lineage_parent_id")), "id", "full"
    ).fillna(0, "n_sets")
    conflict = (
        F.when(F.col("n_sets") > 1, "several_sets")
        .when(F.col("n_sets") == 0, "no_set")
        .when(
            ~F.col("lineage_parent_id").eqNullSafe(F.col("set_parent_id")),
            "other_parent",
        )
    )
    checked = joined.select(
        "id", conflict.alias("conflict"), "n_sets", "set_parent_id", "lineage_parent_id"
    )
    return checked.dropna(subset="conflict")


def find_chain_breaks(published_moves: DataFrame) -> DataFrame:
    """Return moves whose old parent differs from the new parent of the child's previous move.

    ``kind`` is ``no_start`` if there is no previous move, ``retry`` for a duplicate of it, and ``gap`` otherwise.
    """
    moves = with_default_parents(published_moves)
    with_previous = KeyedWindow.of(moves, "child_id", "seq").previous(
        moves,
        previous_seq="seq",
        previous_old="old_parent_id",
        previous_new="new_parent_id",
    )
    is_retry = F.expr("old_parent_id = previous_old AND new_parent_id = previous_new")
    kind = (
        F.when(F.col("previous_seq").isNull(), "no_start")
        .when(is_retry, "retry")
        .otherwise("gap")
    )
    expected = coalesce_to_undefined("previous_new")
    return with_previous.where(F.col("old_parent_id") != expected).select(
        "seq",
        "child_id",
        "old_parent_id",
        expected.alias("expected_parent_id"),
        "previous_seq",
        kind.alias("kind"),
    )
