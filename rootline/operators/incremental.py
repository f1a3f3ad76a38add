"""Apply a batch of edge updates to stored edges and lineages incrementally, without replaying the log.

Stored paths identify the descendants of a changed node, so no top-down traversal is needed. Only those
nodes are resolved again, against the stored lineages of their unaffected parents. A small batch reads only
the pages containing its keys and the subtrees it moves. A larger batch scans the stored tables, but avoids
shuffling them as long as its keys can be broadcast. A batch comparable in size to the tables shuffles each once.

The result matches a full recompute over the whole log as long as each child's updates arrive in order.
"""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rootline.functions.ids import UNDEFINED, is_valid_node_id
from rootline.functions.paths import breadcrumb, direct_parent, path_key
from rootline.operators.changelog import (
    MOVE_COLUMNS,
    EdgeHistory,
    current_edge_aggregates,
    is_move,
)
from rootline.operators.lineage import resolve_history, resolve_nodes
from rootline.operators.nodes import get_cycle_closing_edges
from rootline.operators.versions import VersionedRows
from rootline.plans.checkpoints import SizedDataFrame, checkpoint
from rootline.plans.joins import restrict, salted_join
from rootline.plans.ordering import KeyedWindow
from rootline.plans.pruning import MAX_PUSHDOWN_KEYS, any_of
from rootline.plans.skew import find_hot_keys

EDGE_FIELDS = ("parent_id", "since_seq", "last_seq", "is_self_parent")

_MAX_BATCH_ID = 2**63 - 1
_MOVES_FROM_STORED_PARENTS = (
    "count_if(old_parent_id = old_edge.parent_id AND old_parent_id != new_parent_id)"
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StoredState:
    """The stored ``edges`` and ``lineage``, each sorted by its key, and the same lineages sorted by ``path_key``."""

    edges: VersionedRows
    lineage: VersionedRows
    by_path: VersionedRows

    def below(self, roots: SizedDataFrame, try_pushdown: bool) -> DataFrame:
        """Return ``(id, batch_id)`` of stored versions under the subtree ``roots``, including all current ones.

        An id without a lineage has no stored descendants. If few roots have a lineage, ``try_pushdown`` limits
        the scan to their subtrees, each a ``path_key`` range. With many roots, siblings written in the same batch
        are checked as a group because they share a lineage.
        """
        versions = self.by_path.rows
        if try_pushdown:
            first_key = path_key(breadcrumb("parents", "id")).alias("first_key")
            roots = checkpoint(self.lineage.latest_of(roots).select("id", first_key))
            if not roots.rows:
                return versions.select("id", "batch_id").where("false")
            if roots.rows <= MAX_PUSHDOWN_KEYS:
                start_keys = sorted(
                    {row["first_key"] for row in roots.df.select("first_key").collect()}
                )
                range_filters = [
                    f"path_key BETWEEN '{key}' AND '{key}~'" for key in start_keys
                ]
                # Rows written by version 0.1 have no path_key.
                versions = versions.where(any_of([*range_filters, "path_key IS NULL"]))
        roots, ancestor = roots.select(F.col("id").alias("ancestor_id")), F.explode(
            "parents"
        ).alias("ancestor_id")
        if roots.is_tiny:
            return restrict(versions.select("id", "batch_id", ancestor), roots).select(
                "id", "batch_id"
            )
        sibling_keys = ("parent_id", "batch_id")
        versions = versions.withColumn("parent_id", direct_parent("parents"))
        paths = checkpoint(
            versions.select(*sibling_keys, "parents").distinct()
        ).df.select(*sibling_keys, ancestor)
        hot_keys = find_hot_keys(paths, ["ancestor_id"])
        matched = salted_join(
            paths,
            roots.df.distinct().hint("merge"),
            ["ancestor_id"],
            hot_keys,
            "left_semi",
        )
        sibling_groups = checkpoint(matched.select(*sibling_keys).distinct())
        return restrict(versions.select("id", *sibling_keys), sibling_groups).select(
            "id", "batch_id"
        )


@dataclass(frozen=True)
class NodeChanges:
    """The before and after state of every node that a batch references or may have moved.

    ``nodes`` holds each node's edge, ``parents`` and ``cut_id`` after the batch, and its ``old_edge`` and
    ``old_parents`` before the batch, which are null if they did not exist.
    """

    nodes: SizedDataFrame

    def edge_changes(self) -> DataFrame:
        """Return the rows to upsert into the edge table."""
        is_changed = ~F.struct(*EDGE_FIELDS, "cut_id").eqNullSafe(F.col("old_edge"))
        changed = self.nodes.df.where(F.col("last_seq").isNotNull() & is_changed)
        return changed.select(F.col("id").alias("child_id"), *EDGE_FIELDS, "cut_id")

    def lineage_changes(self) -> DataFrame:
        """Return new or changed lineages as ``(id, old_parents, parents)``."""
        is_changed = ~F.col("parents").eqNullSafe(F.col("old_parents"))
        return self.nodes.df.where(is_changed).select("id", "old_parents", "parents")

    def membership_changes(self) -> DataFrame:
        """Emit an add delta for each moved node, plus a remove delta if it previously had a different parent."""
        moved = self.nodes.df.where(
            ~F.col("since_seq").eqNullSafe(F.col("old_edge.since_seq"))
        )
        old_parent_expr = "if(old_edge.since_seq IS NULL, NULL, nullif(old_edge.parent_id, parent_id))"
        deltas_expr = f"stack(2, parent_id, true, {old_parent_expr}, false) AS (parent_id, is_add)"
        return moved.selectExpr(
            "since_seq AS seq", "id AS child_id", deltas_expr
        ).dropna(subset="parent_id")

    def new_cycle_cuts(self) -> DataFrame:
        """Return updates that newly close a cycle, as rejected rows."""
        was_cut = F.col("old_edge.cut_id").eqNullSafe(F.col("id"))
        is_same_edge = F.col("old_edge.since_seq").eqNullSafe(F.col("since_seq"))
        return get_cycle_closing_edges(self.nodes.df.where(~(was_cut & is_same_edge)))


@dataclass(frozen=True)
class BatchEffect(NodeChanges):
    """The result of applying one batch of an ordered log. ``transitions`` holds its previously unseen updates."""

    transitions: DataFrame

    def moves(self) -> DataFrame:
        """Return the updates that changed a parent."""
        return self.transitions.where(is_move()).select(*MOVE_COLUMNS)


def new_transitions(edges: VersionedRows, updates: SizedDataFrame) -> SizedDataFrame:
    """Add the child's previous parent to each normalized update, using the stored edges as the initial state.

    Updates at or below the child's stored ``last_seq`` are skipped as already processed, and the skipped
    count is logged. Each row keeps the stored edge as ``old_edge``.
    """
    by_child = KeyedWindow.of(updates, "child_id", "seq")
    stored_edges = edges.covering(updates.select("child_id"))
    incoming = updates.df.distinct() if by_child.has_hot_copies else updates.df
    joined = salted_join(
        incoming,
        as_old_edges(stored_edges, "child_id").hint("merge"),
        ["child_id"],
        by_child.hot,
    )
    new_updates = joined.where(
        F.col("old_edge").isNull() | (F.col("seq") > F.col("old_edge.last_seq"))
    )
    lagged = by_child.previous(
        new_updates, old_parent_id="parent_id"
    ).withColumnRenamed("parent_id", "new_parent_id")
    old_parent = F.coalesce("old_parent_id", "old_edge.parent_id", F.lit(UNDEFINED))
    transitions = checkpoint(
        lagged.withColumn("old_parent_id", old_parent),
        n_stored=_MOVES_FROM_STORED_PARENTS,
    )
    if n_skipped := updates.rows - transitions.rows:
        logger.warning(
            "Skipped %d of %d updates as copies or as older than their child's",
            n_skipped,
            updates.rows,
        )
    return transitions


def latest_edges(transitions: DataFrame) -> DataFrame:
    """Return each child's edge after applying its new transitions."""
    edges = transitions.groupBy("child_id").agg(
        *current_edge_aggregates(), F.max("old_edge.since_seq").alias("old_since")
    )
    return edges.withColumn("since_seq", F.coalesce("since_seq", "old_since")).drop(
        "old_since"
    )


def initial_load(history: EdgeHistory) -> BatchEffect:
    """Compute the effect of a batch on an empty hierarchy by resolving it in full."""
    nodes = resolve_history(history).nodes
    null_edge = F.when(F.lit(False), F.struct(*EDGE_FIELDS, "cut_id"))
    empty_state = {
        "old_edge": null_edge,
        "old_parents": F.lit(None).cast("array<string>"),
    }
    return BatchEffect(
        checkpoint(nodes.withColumns(empty_state)), history.transitions()
    )


def apply_updates(state: StoredState, updates: SizedDataFrame) -> BatchEffect:
    """Compute the changes that normalized updates make to the stored edges and lineages."""
    with state.edges.held_for(updates) as edges:
        transitions = new_transitions(edges, updates)
        moved = replace(
            transitions, df=transitions.df.where(is_move() | F.col("old_edge").isNull())
        )
        referenced = transitions.df.select(
            F.explode(F.array("child_id", "new_parent_id")).alias("id")
        )
        nodes = apply_edges(
            replace(state, edges=edges), latest_edges(transitions.df), moved, referenced
        )
    return BatchEffect(nodes, transitions.df)


def apply_edges(
    state: StoredState, upserts: DataFrame, moved: SizedDataFrame, referenced: DataFrame
) -> SizedDataFrame:
    """Merge ``upserts`` over the stored edges and return the node table for ``NodeChanges``.

    ``moved`` holds the ``child_id`` and ``old_edge`` of new or moved children; its ``n_stored`` metric counts
    the moved ones. ``referenced`` holds the ``id`` of every child and parent in the batch.
    """
    scope = checkpoint(
        _load_nodes_in_scope(
            state, upserts, _find_candidate_nodes(state, moved, referenced)
        )
    )
    resolved = resolve_nodes(
        scope, known=F.when(~F.col("is_affected"), F.col("old_parents"))
    ).nodes
    cut_id = F.when(F.col("is_affected"), F.col("cut_id")).otherwise(
        F.col("old_edge.cut_id")
    )
    return checkpoint(resolved.withColumn("cut_id", cut_id).drop("is_affected"))


def _load_nodes_in_scope(
    state: StoredState, upserts: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Build the node table for all affected and referenced nodes, joined with their stored state."""
    if state.edges.held is None:
        ids = checkpoint(candidates)
        nodes = ids.df
        stored_paths = state.lineage.covering(ids.select("id"))
        stored_edges = state.edges.covering(ids.select(F.col("id").alias("child_id")))
    else:
        nodes = candidates
        stored_paths = state.lineage.latest()
        stored_edges = state.edges.held
    stored_paths = stored_paths.withColumnRenamed("parents", "old_parents")
    for lookup in (
        stored_paths,
        as_old_edges(stored_edges, "id"),
        upserts.withColumnRenamed("child_id", "id"),
    ):
        nodes = nodes.join(lookup.hint("merge"), "id", "left")

    edge_columns = {name: F.coalesce(name, f"old_edge.{name}") for name in EDGE_FIELDS}
    edge_columns["parent_id"] = F.coalesce(edge_columns["parent_id"], F.lit(UNDEFINED))
    is_affected = F.col("old_parents").isNull() | (
        F.col("affected_in") >= F.col("batch_id")
    )
    return nodes.withColumns(edge_columns).select(
        "id", *EDGE_FIELDS, "old_edge", "old_parents", is_affected.alias("is_affected")
    )


def _find_candidate_nodes(
    state: StoredState, moved: SizedDataFrame, referenced: DataFrame
) -> DataFrame:
    """Return candidate ids, each with the latest stored version in which it descends from a changed node.

    A changed node is one that moved or was newly declared. Moving a member of a cycle also changes the
    node at which that cycle is cut, even though the cut node's own path does not show it.
    """
    changed = moved.df.select(
        F.explode(F.array("child_id", "old_edge.cut_id")).alias("id")
    ).dropna()
    return (
        state.below(
            SizedDataFrame(changed, 2 * moved.rows, moved.size),
            moved.metrics["n_stored"] <= MAX_PUSHDOWN_KEYS,
        )
        .unionByName(changed.withColumn("batch_id", F.lit(_MAX_BATCH_ID)))
        .unionByName(referenced.withColumn("batch_id", F.lit(-_MAX_BATCH_ID)))
        .where(is_valid_node_id("id"))
        .groupBy("id")
        .agg(F.max("batch_id").alias("affected_in"))
    )


def as_old_edges(stored_edges: DataFrame, join_key: str) -> DataFrame:
    """Project stored edges to the child id, aliased as ``join_key``, and an ``old_edge`` struct."""
    fields = [name for name in (*EDGE_FIELDS, "cut_id") if name in stored_edges.columns]
    return stored_edges.select(
        F.col("child_id").alias(join_key), F.struct(*fields).alias("old_edge")
    )
