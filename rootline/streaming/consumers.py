"""Streaming consumers of published lineages, which may arrive late, duplicated or out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rootline import schemas
from rootline.functions.paths import report_line
from rootline.operators.closure import descendant_count_changes
from rootline.plans.checkpoints import checkpoint
from rootline.sinks.store import Changes, Store, Table
from rootline.sources.records import LINEAGE_TOPIC, decode_records
from rootline.streaming.runner import commit_batches

FEED = Table("lines", "seq BIGINT, id STRING, line STRING", sorted_by="seq")

# A deleted id keeps a tombstone row with null parents. Its offset prevents an older record from restoring the id.
MIRROR = Table(
    "lineage", "id STRING, record_offset BIGINT, parents ARRAY<STRING>", keys=("id",)
)
QUARANTINED_RECORDS = Table(
    "quarantine",
    "record_offset BIGINT, status STRING, record_key BINARY, record_value BINARY",
    sorted_by="record_offset",
)

COUNTED_LINEAGE = Table("lineage", schemas.LINEAGE_LOG, keys=("id",))
DESCENDANT_COUNTS = Table(
    "counts",
    "ancestor_id STRING, n_descendants BIGINT, n_children BIGINT",
    keys=("ancestor_id",),
    alive="n_descendants > 0",
)


def feed_lines(
    lineage_log: DataFrame,
    output: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the report line of every published version to `lines`, exactly once.

    Versions may arrive arbitrarily late, so the deduplication state can never be evicted. Deduplicating
    against the sink itself avoids keeping a second copy as streaming state.
    """
    store = Store(lineage_log.sparkSession, output)

    def process_batch(batch_df: DataFrame) -> Changes:
        lines = checkpoint(
            batch_df.select("seq", "id", report_line("id", "parents").alias("line"))
        )
        return {FEED: store.unlogged(FEED, lines, ["seq", "id"])}

    return commit_batches(lineage_log, store, process_batch, checkpoint_dir, interval)


def mirror_lineage(
    records: DataFrame, output: str, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Replicate the `lineage` table from raw records, routing invalid records to `quarantine`."""
    store = Store(records.sparkSession, output)

    def process_batch(batch_df: DataFrame) -> Changes:
        decoded = checkpoint(decode_records(batch_df, [LINEAGE_TOPIC]))
        is_valid = F.col("status").isin("ok", "tombstone")
        valid_records = decoded.where(is_valid).select("id", "record_offset", "parents")
        invalid_records = decoded.where(~is_valid).select(
            "record_offset", "status", "record_key", "record_value"
        )
        return {
            MIRROR: store.versions(MIRROR)
            .superseding(valid_records, "record_offset")
            .drop("replaced"),
            QUARANTINED_RECORDS: store.unlogged(
                QUARANTINED_RECORDS, invalid_records, ["record_offset"]
            ),
        }

    return commit_batches(
        records.where(F.col("topic") == LINEAGE_TOPIC.name),
        store,
        process_batch,
        checkpoint_dir,
        interval,
    )


def read_mirrored_lineage(store: Store) -> DataFrame:
    """Read the replica maintained by ``mirror_lineage``, excluding tombstones."""
    return store.current(MIRROR).where(F.col("parents").isNotNull())


def count_descendants(
    lineage_log: DataFrame,
    output: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain descendant counts per ancestor in `counts`, retracting a node's old path when it moves."""
    store = Store(lineage_log.sparkSession, output)

    def process_batch(batch_df: DataFrame) -> Changes:
        updates = checkpoint(batch_df.select("seq", "id", "parents"))
        upserts = checkpoint(
            store.versions(COUNTED_LINEAGE).superseding(updates, "seq")
        ).df
        count_deltas = checkpoint(
            descendant_count_changes(
                upserts.withColumn("old_parents", F.col("replaced.parents"))
            )
        )
        updated_counts = store.versions(DESCENDANT_COUNTS).increased_by(count_deltas)
        return {
            COUNTED_LINEAGE: upserts.drop("replaced"),
            DESCENDANT_COUNTS: updated_counts,
        }

    return commit_batches(lineage_log, store, process_batch, checkpoint_dir, interval)
