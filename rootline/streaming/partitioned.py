"""Maintain lineages from a partitioned source with no ordering guarantee across partitions.

A child's records are ordered by offset and then by partition. Offsets cannot determine which of two
children moved last, so a cycle is broken at the node whose move was *sent* last. In this job's ``edges``
table, ``since_seq`` holds that timestamp in microseconds.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rootline.functions.ids import coalesce_to_undefined
from rootline.jobs.maintenance import lineage_view, stored_state
from rootline.operators.changelog import normalize, rejected_updates
from rootline.operators.incremental import NodeChanges, apply_edges, as_old_edges
from rootline.plans.checkpoints import SizedDataFrame, checkpoint
from rootline.plans.ordering import KeyedWindow
from rootline.plans.pruning import fetch
from rootline.sinks.store import Changes, Store, Table
from rootline.sources.records import decode_edges
from rootline.streaming.runner import commit_batches

_RECORD_SCHEMA = (
    "seq BIGINT, partition_id INT, child_id STRING, parent_id STRING, sent_at TIMESTAMP"
)

RECORDS = Table(
    "records", f"{_RECORD_SCHEMA}, is_self_parent BOOLEAN", sorted_by="child_id"
)
REJECTED_RECORDS = Table(
    "quarantine", f"{_RECORD_SCHEMA}, reason STRING", sorted_by="seq"
)
CYCLE_CUTS = Table("cycle_cuts", "child_id STRING, parent_id STRING, sent_at TIMESTAMP")


def maintain_from_partitions(
    records: DataFrame, output: str, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain edges and lineages from partitioned keyed records, without waiting for lagging partitions.

    Each child's history is stored in `records`, so the result is the same however partitions interleave,
    even for a child that appears in several of them. Rejected records are written to `quarantine`, and
    moves that close a cycle to `cycle_cuts`.
    """
    store = Store(records.sparkSession, output)

    def process_batch(batch_df: DataFrame) -> Changes:
        edge_log = decode_edges(batch_df, "partition_id").drop("is_malformed")
        state = stored_state(store)
        updates = checkpoint(normalize(edge_log).distinct())
        stored_records = fetch(
            store.versions(RECORDS).rows.drop("batch_id"),
            updates.select("child_id"),
            may_skew=True,
        )
        new_edges = _current_edges(checkpoint(stored_records.unionByName(updates.df)))

        is_unchanged = (
            "parent_id <=> old_edge.parent_id AND since_seq <=> old_edge.since_seq"
        )
        referenced_ids = updates.df.select(
            F.explode(F.array("child_id", "parent_id")).alias("id")
        )
        with state.edges.held_for(new_edges) as edges:
            old_edges = as_old_edges(
                edges.covering(new_edges.select("child_id")), "child_id"
            )
            joined_edges = new_edges.df.join(
                old_edges.hint("merge"), "child_id", "left"
            )
            moved_edges = checkpoint(
                joined_edges.where(f"NOT ({is_unchanged})"), n_stored="count(old_edge)"
            )
            node_changes = NodeChanges(
                apply_edges(
                    replace(state, edges=edges),
                    new_edges.df,
                    moved_edges,
                    referenced_ids,
                )
            )

        rejected_records = checkpoint(
            rejected_updates(edge_log, "partition_id", "sent_at")
        )
        return {
            **lineage_view(node_changes),
            RECORDS: updates.df,
            REJECTED_RECORDS: store.unlogged(
                REJECTED_RECORDS, rejected_records, ["seq", "partition_id"]
            ),
            CYCLE_CUTS: node_changes.new_cycle_cuts().selectExpr(
                "child_id", "parent_id", "timestamp_micros(seq) AS sent_at"
            ),
        }

    return commit_batches(records, store, process_batch, checkpoint_dir, interval)


def _current_edges(records: SizedDataFrame) -> SizedDataFrame:
    """Compute each child's current edge from all its records. The window is split for hot keys to limit skew."""
    with_position = records.bounding(
        records.df.withColumn("position", F.array("seq", "partition_id")), growth=2
    )
    transitions = KeyedWindow.of(with_position, "child_id", "position").previous(
        with_position.df, old_parent_id="parent_id"
    )
    latest_record = F.max_by(
        F.struct("parent_id", "seq", "is_self_parent"), "position"
    ).alias("last")
    move_position = F.when(
        coalesce_to_undefined("old_parent_id") != F.col("parent_id"), F.col("position")
    )
    edges = transitions.groupBy("child_id").agg(
        latest_record,
        F.max_by(F.unix_micros("sent_at"), move_position).alias("since_seq"),
    )
    return checkpoint(
        edges.select("child_id", "last.*", "since_seq").withColumnRenamed(
            "seq", "last_seq"
        )
    )
