"""Incrementally maintain a stored hierarchy from scheduled or streaming batches of edge updates."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rootline import schemas
from rootline.functions.paths import path_key
from rootline.operators.changelog import (
    EdgeHistory,
    NullParent,
    normalize,
    rejected_updates,
)
from rootline.operators.children import child_deltas
from rootline.operators.closure import closure_changes
from rootline.operators.impact import precheck_moves
from rootline.operators.incremental import (
    BatchEffect,
    NodeChanges,
    StoredState,
    apply_updates,
    initial_load,
)
from rootline.plans.checkpoints import checkpoint
from rootline.plans.threads import run_concurrently
from rootline.sinks.releases import Release, publish
from rootline.sinks.store import Changes, Store, Table
from rootline.sources.logs import read_log

EDGE_SCHEMA = "child_id STRING, parent_id STRING, since_seq BIGINT, last_seq BIGINT, is_self_parent BOOLEAN"

EDGES = Table("edges", f"{EDGE_SCHEMA}, cut_id STRING", keys=("child_id",))
LINEAGE = Table("lineage", schemas.LINEAGE, keys=("id",))
# History is sorted by path, so its latest versions also act as an index for finding a moved node's descendants.
HISTORY = Table(
    "history",
    "id STRING, old_parents ARRAY<STRING>, parents ARRAY<STRING>, path_key STRING",
    keys=("id",),
    sorted_by="path_key",
)
QUARANTINE = Table(
    "quarantine",
    "seq BIGINT, child_id STRING, parent_id STRING, reason STRING",
    sorted_by="seq",
)

MOVES = Table("moves", schemas.MOVES)
CHILD_DELTAS = Table("child_deltas", schemas.CHILD_DELTAS)
CHILDREN = Table(
    "children", schemas.CHILD_DELTAS, keys=("parent_id", "child_id"), alive="is_add"
)

CLOSURE = Table(
    "closure",
    "ancestor_id STRING, id STRING, action STRING, old_distance BIGINT, distance BIGINT",
    keys=("ancestor_id", "id"),
    alive="action != 'delete'",
)

View = Callable[[BatchEffect], Changes]


class PendingBatch(NamedTuple):
    """A batch that has been computed but not yet committed."""

    effect: BatchEffect
    changes: Changes


def stored_state(store: Store) -> StoredState:
    """Return the versioned tables that a batch of updates is applied to."""
    return StoredState(
        store.versions(EDGES), store.versions(LINEAGE), store.versions(HISTORY)
    )


def lineage_view(effect: NodeChanges) -> Changes:
    """Return changes to the edge, lineage and history tables, which every stored hierarchy maintains."""
    lineage_changes = effect.lineage_changes()
    return {
        EDGES: effect.edge_changes(),
        LINEAGE: lineage_changes.drop("old_parents"),
        HISTORY: lineage_changes.withColumn("path_key", path_key("parents")),
    }


def children_view(effect: BatchEffect) -> Changes:
    """Return changes to the move log, child delta log and children table (one row per parent-child pair)."""
    moves = checkpoint(effect.moves()).df
    return {
        MOVES: moves,
        CHILD_DELTAS: child_deltas(moves),
        CHILDREN: effect.membership_changes(),
    }


def closure_view(effect: BatchEffect) -> Changes:
    """Return changes to the closure table of ancestor-descendant pairs."""
    return {CLOSURE: closure_changes(effect.lineage_changes())}


class StoredHierarchy:
    """A hierarchy persisted in a store's ``EDGES``, ``LINEAGE``, ``HISTORY`` and ``QUARANTINE`` tables.

    ``views`` adds derived tables to every commit and must not change after the first batch.
    """

    def __init__(
        self, store: Store, views: Sequence[View] = (), null_parent: NullParent = "root"
    ):
        self.store = store
        self._views = views
        self._null_parent = null_parent

    def apply(self, updates: DataFrame) -> BatchEffect:
        """Merge ``(seq, child_id, parent_id)`` rows into the store. This operation is idempotent."""
        batch_id = self.store.next_batch_id()
        effect, changes = self.preview(updates)
        self.store.commit(batch_id, changes)
        return effect

    def preview(self, updates: DataFrame) -> PendingBatch:
        """Compute the effect of the updates and the rows to write to each table, without committing."""
        store, updates = self.store, updates.select("seq", "child_id", "parent_id")
        if store.next_batch_id():
            effect, rejected = run_concurrently(
                store.spark,
                lambda: apply_updates(
                    stored_state(store),
                    checkpoint(normalize(updates, self._null_parent)),
                ),
                lambda: store.unlogged(
                    QUARANTINE, checkpoint(rejected_updates(updates)), ["seq"]
                ),
            )
        else:
            effect = initial_load(EdgeHistory.of(updates, self._null_parent))
            rejected = rejected_updates(updates)
        changes = {QUARANTINE: rejected.unionByName(effect.new_cycle_cuts())}
        for view in (lineage_view, *self._views):
            changes |= view(effect)
        return PendingBatch(effect, changes)


def apply_edge_log(
    spark: SparkSession,
    source: str,
    output: str,
    with_closure: bool = False,
    null_parent: NullParent = "root",
) -> Store:
    """Merge a log of edge updates into a stored hierarchy, creating it on the first run."""
    views = (children_view, closure_view) if with_closure else (children_view,)
    hierarchy = StoredHierarchy(Store(spark, output), views, null_parent)
    hierarchy.apply(read_log(spark, source, schemas.EDGE_LOG))
    return hierarchy.store


def precheck_edge_log(
    spark: SparkSession, source: str, stored: str, output: str
) -> Release:
    """Validate proposed edge updates against a stored hierarchy without modifying it, and write `verdicts`."""
    store = Store(spark, stored)
    nodes = store.current(LINEAGE).join(
        store.current(EDGES).withColumnRenamed("child_id", "id"), "id", "left"
    )
    verdicts = precheck_moves(nodes, read_log(spark, source, schemas.EDGE_LOG))
    return publish(spark, output, {"verdicts": verdicts})
