"""Streaming jobs that derive moves, child sets and lineages from edge updates.

A move affects an entire subtree, which a per-key stateful operator cannot access, and a batch may be
heavily skewed toward one child or parent. These jobs therefore keep their state in tables and access
it with regular joins in each batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rootline import schemas
from rootline.jobs.maintenance import (
    EDGE_SCHEMA,
    HISTORY,
    MOVES,
    StoredHierarchy,
    children_view,
)
from rootline.operators.changelog import (
    MOVE_COLUMNS,
    NullParent,
    is_move,
    latest_by_key,
    normalize,
)
from rootline.operators.children import PAGE_SIZE, paginate_child_sets, memberships
from rootline.operators.incremental import new_transitions, latest_edges
from rootline.plans.checkpoints import checkpoint
from rootline.plans.joins import restrict
from rootline.plans.pruning import fetch
from rootline.sinks.store import Changes, Store, Table
from rootline.sources.records import decode_edges
from rootline.streaming.runner import commit_batches

LAST_PARENTS = Table("last_parents", EDGE_SCHEMA, keys=("child_id",))
MEMBERSHIPS = Table(
    "memberships",
    f"{schemas.CHILD_DELTAS}, was_added BOOLEAN",
    keys=("parent_id", "child_id"),
)
PUBLISHED_SETS = Table(
    "child_sets",
    "parent_id STRING, page BIGINT, children ARRAY<STRING>",
    keys=("parent_id", "page"),
    alive="children IS NOT NULL",
)


def maintain_from_records(
    records: DataFrame,
    output: str,
    checkpoint_dir: str,
    interval: str | None = None,
    null_parent: NullParent = "root",
) -> StreamingQuery:
    """Incrementally maintain moves, child deltas, children, edges and lineages from raw keyed records."""
    hierarchy = StoredHierarchy(
        Store(records.sparkSession, output), [children_view], null_parent
    )
    return maintain_hierarchy(
        decode_edges(records), hierarchy, checkpoint_dir, interval
    )


def maintain_lineage(
    edge_log: DataFrame,
    output: str,
    checkpoint_dir: str,
    interval: str | None = None,
    null_parent: NullParent = "root",
) -> StreamingQuery:
    """Incrementally maintain edges and lineages from typed edge updates, emitting one final version per batch."""
    hierarchy = StoredHierarchy(
        Store(edge_log.sparkSession, output), null_parent=null_parent
    )
    return maintain_hierarchy(edge_log, hierarchy, checkpoint_dir, interval)


def maintain_hierarchy(
    edge_log: DataFrame,
    hierarchy: StoredHierarchy,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Apply a stream of edge updates to any stored hierarchy, such as one loaded by a batch job."""
    return commit_batches(
        edge_log,
        hierarchy.store,
        lambda batch_df: hierarchy.preview(batch_df).changes,
        checkpoint_dir,
        interval,
    )


def stream_lineage_changes(
    spark: SparkSession, store_path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a stored hierarchy's changes as ``(seq, id, parents)``, where ``seq`` is the batch id."""
    return (
        Store(spark, store_path)
        .follow(HISTORY, files_per_batch)
        .selectExpr("batch_id AS seq", "id", "parents")
    )


def track_moves(
    edge_log: DataFrame, output: str, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append every parent change to `moves`, retaining each child's latest parent indefinitely."""
    store = Store(edge_log.sparkSession, output)

    def process_batch(batch_df: DataFrame) -> Changes:
        updates = checkpoint(normalize(batch_df.select("seq", "child_id", "parent_id")))
        transitions = new_transitions(store.versions(LAST_PARENTS), updates).df
        return {
            MOVES: transitions.where(is_move()).select(*MOVE_COLUMNS),
            LAST_PARENTS: latest_edges(transitions),
        }

    return commit_batches(edge_log, store, process_batch, checkpoint_dir, interval)


def track_child_sets(
    deltas: DataFrame,
    output: str,
    checkpoint_dir: str,
    interval: str | None = None,
    page_size: int = PAGE_SIZE,
) -> StreamingQuery:
    """Apply add and remove deltas, appending each affected parent's child set to `child_sets` in every batch."""
    store = Store(deltas.sparkSession, output)

    def process_batch(batch_df: DataFrame) -> Changes:
        updates = checkpoint(batch_df.select("seq", "parent_id", "child_id", "is_add"))
        stored_pairs = store.versions(MEMBERSHIPS).rows
        # Pairs that were only ever removed, such as all those under __undefined__, are needed only if they recur.
        added_pairs = fetch(
            stored_pairs.where("was_added"), updates.select("parent_id"), may_skew=True
        )
        remove_only_pairs = fetch(
            stored_pairs.where("NOT was_added"), updates.select("parent_id", "child_id")
        )
        existing_pairs = added_pairs.unionByName(remove_only_pairs).withColumn(
            "stored_seq", F.col("seq")
        )
        combined = existing_pairs.unionByName(
            updates.df.withColumn("was_added", F.col("is_add")),
            allowMissingColumns=True,
        )
        is_new = (~F.max("seq").eqNullSafe(F.max("stored_seq"))).alias("is_new")
        pairs = checkpoint(
            memberships(combined, F.bool_or("was_added").alias("was_added"), is_new)
        )
        changed_pairs = pairs.where("is_new")
        affected_parents = changed_pairs.select("parent_id")
        pages = paginate_child_sets(
            pairs.bounding(restrict(pairs.df, affected_parents)), page_size
        )
        # Write a tombstone for each previous page that is not replaced by a new one.
        previous_pages = fetch(
            store.versions(PUBLISHED_SETS).rows, affected_parents
        ).where("page > 0 AND children IS NOT NULL")
        pages_with_tombstones = previous_pages.select("parent_id", "page").unionByName(
            pages, allowMissingColumns=True
        )
        upserts = latest_by_key(
            pages_with_tombstones, PUBLISHED_SETS.keys, F.col("children").isNotNull()
        )
        return {MEMBERSHIPS: changed_pairs.df.drop("is_new"), PUBLISHED_SETS: upserts}

    return commit_batches(deltas, store, process_batch, checkpoint_dir, interval)
