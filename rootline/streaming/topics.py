"""Streaming job that publishes hierarchy changes as keyed records for downstream consumers."""

from dataclasses import astuple
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rootline import schemas
from rootline.jobs.maintenance import CHILDREN, MOVES, StoredHierarchy, children_view
from rootline.jobs.resolve import OutputNames
from rootline.operators.changelog import NullParent
from rootline.operators.children import paginate_child_sets, memberships
from rootline.operators.incremental import BatchEffect
from rootline.plans.checkpoints import checkpoint
from rootline.plans.ordering import with_global_running_total
from rootline.plans.pruning import fetch
from rootline.sinks.store import Changes, Store, Table
from rootline.sources import records
from rootline.streaming.hierarchy import maintain_hierarchy

# An offset holds the batch ID in its high bits and the row index within the batch in this many low bits.
_ROW_INDEX_BITS = 38


def publish_topics(
    source_records: DataFrame,
    output: str,
    checkpoint_dir: str,
    interval: str | None = None,
    names: OutputNames | None = None,
    null_parent: NullParent = "root",
) -> StreamingQuery:
    """Maintain a hierarchy, appending its moves, child deltas, child sets and lineages to four topics.

    Each topic is stored as the table `topic-<name>`, so it is committed atomically with the state it is
    derived from. Offsets within a topic are unique and increase in publication order.
    """
    store = Store(source_records.sparkSession, output)
    hierarchy = StoredHierarchy(
        store, [partial(_topics_view, store, topic_tables(names))], null_parent
    )
    return maintain_hierarchy(
        records.decode_edges(source_records), hierarchy, checkpoint_dir, interval
    )


def topic_tables(names: OutputNames | None = None) -> list[Table]:
    """Return the move, delta, child set and lineage tables. Their ``topic`` column keeps the default name."""
    return [
        Table(f"topic-{name}", f"{schemas.TOPIC_RECORDS}, seq BIGINT")
        for name in astuple(names or OutputNames())
    ]


def stream_published_topic(
    spark: SparkSession, stored: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a topic written by ``publish_topics`` as a stream of keyed records."""
    return (
        Store(spark, stored)
        .follow(Table(f"topic-{name}", schemas.TOPIC_RECORDS), files_per_batch)
        .drop("batch_id")
    )


def _topics_view(store: Store, tables: list[Table], effect: BatchEffect) -> Changes:
    child_changes = children_view(effect)
    moves = checkpoint(
        with_global_running_total(child_changes[MOVES], "seq", "place", F.lit(1))
    ).df
    unpivot_expr = (
        "stack(2, old_parent_id, false, 2 * place, new_parent_id, true, 2 * place + 1)"
    )
    deltas = moves.selectExpr(
        "seq", "child_id", f"{unpivot_expr} AS (parent_id, is_add, place)"
    )

    affected_parents = checkpoint(deltas.select("parent_id").distinct())
    stored_children = fetch(
        store.versions(CHILDREN).rows.drop("batch_id"), affected_parents, may_skew=True
    )
    pairs = memberships(stored_children.unionByName(child_changes[CHILDREN]))
    # Net changes omit parents whose children were added and removed within the batch, but their sets are published too.
    pairs = pairs.unionByName(
        affected_parents.df.withColumn("is_add", F.lit(False)), allowMissingColumns=True
    )
    pages = paginate_child_sets(checkpoint(pairs))
    lineage = records.with_sentinel_seq(effect.lineage_changes())
    encoded_dfs = (
        records.encode_records(moves, records.MOVES_TOPIC, "place"),
        records.encode_records(deltas, records.DELTAS_TOPIC, "place"),
        _with_interleaved_index(records.encode_child_sets(pages)),
        _with_interleaved_index(records.encode_records(lineage, records.LINEAGE_TOPIC)),
    )
    offset = F.lit(store.next_batch_id() << _ROW_INDEX_BITS) + F.col("place")
    return child_changes | {
        table: df.withColumns(
            {"record_offset": offset, "topic": F.lit(topic.name)}
        ).drop("place")
        for table, topic, df in zip(
            tables, records.PUBLISHED_TOPICS, encoded_dfs, strict=True
        )
    }


def _with_interleaved_index(rows: DataFrame) -> DataFrame:
    """Add a unique ``place`` index without a shuffle by interleaving row numbers across partitions."""
    checkpointed = checkpoint(
        rows.withColumns(_partition_and_row()),
        n_partitions="coalesce(max(partition), 0) + 1",
    )
    row_index = F.col("row") * checkpointed.metrics["n_partitions"] + F.col("partition")
    return checkpointed.df.withColumn("place", row_index).drop("partition", "row")


def _partition_and_row() -> dict[str, Column]:
    # The lower 33 bits of monotonically_increasing_id() are the row number within the partition.
    return {
        "partition": F.spark_partition_id(),
        "row": F.monotonically_increasing_id() % 2**33,
    }
