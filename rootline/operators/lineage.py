"""Resolve each node's lineage: its ancestors, ordered from the top down.

* A node under ``__root__`` has the lineage ``[]``.
* Nodes under ``__undefined__``, self-parented nodes and placeholders have ``[__undefined__]``.
* A cycle is cut at its newest edge: the most recently moved member has ``[__undefined__]``. Its edge is
  retained and takes effect again once another move breaks the cycle.
* Every other node has its parent's lineage followed by the parent.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rootline.functions.ids import ROOT, UNDEFINED
from rootline.functions.paths import (
    breadcrumb,
    detached_lineage,
    direct_parent,
    top_level_lineage,
)
from rootline.operators.changelog import (
    EdgeHistory,
    NullParent,
    latest_by_key,
    normalize,
)
from rootline.operators.climbing import extend_walks
from rootline.operators.nodes import (
    get_cycle_closing_edges,
    inner_nodes,
    build_node_table,
    build_nodes_from_history,
)
from rootline.plans.checkpoints import SizedDataFrame, checkpoint
from rootline.plans.joins import lookup_join

# A path walk tracks its visited ancestors (trail) and its newest edge. If the next walk has the same
# newest edge, that edge was visited twice, so it is the newest edge of a cycle and the walk can stop.
EXTEND_PATH = {
    "up": "if(newest = next_newest, NULL, next_up)",
    "trail": "coalesce(concat(next_trail, trail), trail)",
    "newest": "greatest(newest, next_newest)",
    "cut_id": "coalesce(cut_id, next_cut_id, if(newest = next_newest, newest.id, NULL))",
}
# Size multiplier: an initial walk row holds two copies of each id in its node row, plus some overhead.
WALK_GROWTH = 3


@dataclass(frozen=True)
class Resolution:
    """A resolved hierarchy.

    ``nodes`` is the node table with ``parents`` added, and with ``cut_id`` set for cycle members.
    ``cuts`` contains the update that closed each cycle, as a rejected row.
    ``parent_lineage`` is a cheaper ``lineage`` that skips resolving the leaves. It contains every node with
    children and, if a log was resolved, every node the log ever referenced as a parent.
    """

    nodes: DataFrame
    cuts: DataFrame
    parent_lineage: DataFrame

    @property
    def lineage(self) -> DataFrame:
        """``(id, parents)`` for every node."""
        return self.nodes.select("id", "parents")


def resolve_lineage(edge_log: DataFrame, null_parent: NullParent = "root") -> DataFrame:
    """Return ``(id, parents)`` for every node of a ``(seq, child_id, parent_id)`` log."""
    return resolve_history(EdgeHistory.of(edge_log, null_parent)).lineage


def resolve_history(history: EdgeHistory) -> Resolution:
    """Resolve the hierarchy as of the end of the log."""
    nodes = checkpoint(build_nodes_from_history(history, mark="is_named"))
    return resolve_nodes(
        nodes.bounding(nodes.df.drop("is_named")), inner=nodes.df.where("is_named")
    )


def resolve_edges(edges: DataFrame, with_placeholders: bool = True) -> DataFrame:
    """Return ``(id, parents)`` for a table with one ``(child_id, parent_id)`` row per child.

    The edges are unordered, so a cycle is cut at its greatest id. A missing parent always appears
    in its descendants' lineages, but gets its own row only if ``with_placeholders`` is true.
    """
    normalized_edges = normalize(edges).select(
        "child_id", "parent_id", F.lit(0).alias("since_seq")
    )
    resolved = resolve_nodes(checkpoint(build_node_table(normalized_edges))).nodes
    return (
        resolved if with_placeholders else resolved.dropna(subset="since_seq")
    ).select("id", "parents")


def resolve_nodes(
    nodes: SizedDataFrame, known: Column | None = None, inner: DataFrame | None = None
) -> Resolution:
    """Resolve a node table by traversing up from internal nodes, then joining each node to its parent's lineage.

    Where ``known`` is not null it is used as the node's lineage, and the node's parent may be absent
    from the table. This allows part of a hierarchy to be resolved against the stored remainder.

    ``inner`` is an optional subset of the table that includes every node with children. Passing it skips that lookup.
    """
    seed_lineage = (
        seed_lineage_column()
        if known is None
        else F.coalesce(known, seed_lineage_column())
    )
    unresolved = nodes.df if known is None else nodes.df.where(known.isNull())
    edge_columns = ("id", "parent_id", "since_seq", seed_lineage.alias("settled"))
    internal_nodes = (
        inner_nodes(nodes.select(*edge_columns), unresolved)
        if inner is None
        else inner.select(*edge_columns)
    )
    initial_walks = internal_nodes.select(
        "id", *initial_path_columns(F.col("settled"), "since_seq")
    )
    walks = extend_walks(nodes.bounding(initial_walks, WALK_GROWTH), EXTEND_PATH)

    # A cycle member appears in its own trail, and the next element is its child within the cycle.
    self_position = F.when(
        F.col("cut_id").isNotNull(), F.array_position("trail", F.col("id")).cast("int")
    )
    cycle_child = F.when(self_position > 0, F.get("trail", self_position)).alias(
        "member_below"
    )
    parent_paths = walks.select(
        F.col("id").alias("parent_id"), handed_down(), "cut_id", cycle_child
    )
    resolved = lookup_join(unresolved, parent_paths, ["parent_id"]).select(
        *nodes.df.columns,
        inherited_lineage_column(seed_lineage).alias("parents"),
        F.when(F.col("id") == F.col("member_below"), F.col("cut_id")).alias("cut_id"),
    )
    if known is not None:
        known_nodes = nodes.df.where(known.isNotNull()).withColumn("parents", known)
        resolved = resolved.unionByName(known_nodes, allowMissingColumns=True)
    newest_edges = walks.df.select(
        "id", "cut_id", F.col("newest.seq").alias("since_seq"), "trail"
    )
    cuts = get_cycle_closing_edges(
        newest_edges.withColumn("parent_id", direct_parent("trail"))
    )
    parent_lineage = parent_paths.df.selectExpr(
        "parent_id AS id", "slice(handed_down, 1, size(handed_down) - 1) AS parents"
    )
    return Resolution(resolved, cuts, parent_lineage)


def seed_lineage_column() -> Column:
    """Return the lineage implied by a reserved ``parent_id``, or null for any other parent."""
    parent = F.col("parent_id")
    return F.when(parent == ROOT, top_level_lineage()).when(
        parent == UNDEFINED, detached_lineage()
    )


def initial_path_columns(seed_lineage: Column, seq_column: str) -> list[Column]:
    """Return the columns that start a path walk at a node's own edge. A non-null seed lineage marks it complete."""
    return [
        F.when(seed_lineage.isNull(), F.col("parent_id")).alias("up"),
        F.coalesce(seed_lineage, F.array("parent_id")).alias("trail"),
        F.struct(F.col(seq_column).alias("seq"), "id").alias("newest"),
        F.lit(None).cast("string").alias("cut_id"),
    ]


def handed_down() -> Column:
    """Return the lineage a node's children inherit from its completed walk, truncated at any cycle cut."""
    full_path = breadcrumb("trail", "id")
    suffix_length = F.array_position(F.reverse(full_path), F.col("cut_id")).cast("int")
    truncated_path = F.concat(
        detached_lineage(), F.slice(full_path, -suffix_length, suffix_length)
    )
    return (
        F.when(F.col("cut_id").isNull(), full_path)
        .otherwise(truncated_path)
        .alias("handed_down")
    )


def inherited_lineage_column(seed_lineage: Column) -> Column:
    """Return the lineage of a node that has been joined to its parent's ``handed_down`` and ``cut_id``."""
    cut_lineage = F.when(F.col("id") == F.col("cut_id"), detached_lineage())
    return F.coalesce(seed_lineage, cut_lineage, "handed_down")


def get_lineage_seeds(edge_log: DataFrame) -> DataFrame:
    """Return ``(id, origin, parents)`` for the lineages that need no ancestor lookup.

    ``origin`` is ``root``, ``self_parent`` or ``placeholder``, based on each node's latest update.
    """
    updates = normalize(edge_log.select("seq", "child_id", "parent_id"))
    nodes = build_node_table(latest_by_key(updates, ["child_id"]), updates)
    origin = (
        F.when(F.col("seq").isNull(), "placeholder")
        .when(F.col("is_self_parent"), "self_parent")
        .when(F.col("parent_id") == ROOT, "root")
    )
    return nodes.select(
        "id", origin.alias("origin"), seed_lineage_column().alias("parents")
    ).dropna(subset="origin")
