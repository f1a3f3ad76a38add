"""Streaming jobs that ingest and monitor incoming edge updates."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rootline.functions.ids import is_reserved
from rootline.jobs.edges import REJECTED_LINES
from rootline.operators.activity import classify_updates, daily_counts
from rootline.operators.changelog import normalize
from rootline.operators.orphans import awaited_parents
from rootline.plans.checkpoints import checkpoint
from rootline.sinks.store import Changes, Store, Table
from rootline.sources.lines import parse_line_pairs, refused_lines
from rootline.streaming.runner import commit_batches

_PAIR_SCHEMA = "child_id STRING, parent_id STRING, line_no BIGINT, pair_no BIGINT"

LINE_EDGES = Table("edges", _PAIR_SCHEMA, keys=("child_id",))
REJECTED_PAIRS = Table("refused_pairs", _PAIR_SCHEMA, sorted_by="line_no")
ALERTS = Table(
    "alerts",
    "id STRING, opened_seq BIGINT, first_child_id STRING, closed_seq BIGINT",
    keys=("id",),
)
COUNTED_SEQS = Table("counted", "seq BIGINT", sorted_by="seq")
DAILY_COUNTS = Table(
    "daily_counts",
    "sent_date DATE, n_updates BIGINT, n_bad_child BIGINT, n_self_parent BIGINT, n_detached BIGINT, "
    "n_null_parent BIGINT",
    keys=("sent_date",),
)


def track_line_edges(
    lines: DataFrame, output: str, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the current `edges` table from numbered lines that may arrive out of order.

    Each rejected line is written once to `refused_lines`, and each pair with a reserved child id to `refused_pairs`.
    """
    store = Store(lines.sparkSession, output)

    def process_batch(batch_df: DataFrame) -> Changes:
        pairs = checkpoint(parse_line_pairs(batch_df))
        edges = pairs.bounding(normalize(pairs.df).drop("is_self_parent"))
        return {
            LINE_EDGES: store.versions(LINE_EDGES)
            .superseding(edges, "line_no", "pair_no")
            .drop("replaced"),
            REJECTED_PAIRS: store.unlogged(
                REJECTED_PAIRS,
                pairs.where(is_reserved("child_id")),
                ["line_no", "pair_no"],
            ),
            REJECTED_LINES: store.unlogged(
                REJECTED_LINES, checkpoint(refused_lines(batch_df)), ["line_no"]
            ),
        }

    return commit_batches(lines, store, process_batch, checkpoint_dir, interval)


def alert_missing_parents(
    edge_log: DataFrame, output: str, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Open an alert in `alerts` when an update references an undeclared parent, and close it when the parent arrives.

    Batches must arrive in log order. The state is a few min aggregates per id, so redelivery is idempotent.
    """
    alerts = awaited_parents(normalize(edge_log)).selectExpr(
        "id", "named_seq AS opened_seq", "first_child_id", "declared_seq AS closed_seq"
    )
    store = Store(edge_log.sparkSession, output)
    return commit_batches(
        alerts, store, lambda batch_df: {ALERTS: batch_df}, checkpoint_dir, interval
    )


def count_updates(
    edge_log: DataFrame, output: str, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain `daily_counts` of total and suspect updates. There is no watermark, so late rows are never dropped.

    Processed ``seq`` values are committed to `counted` atomically with the counts, which prevents double counting.
    """
    store = Store(edge_log.sparkSession, output)

    def process_batch(batch_df: DataFrame) -> Changes:
        # Checkpoint as tables so that each pass over these rows benefits from column pruning.
        updates = checkpoint(classify_updates(batch_df), as_table=True)
        new_updates = checkpoint(
            store.unlogged(COUNTED_SEQS, updates, ["seq"]), as_table=True
        ).df
        counts = store.versions(DAILY_COUNTS).increased_by(
            checkpoint(daily_counts(new_updates))
        )
        return {DAILY_COUNTS: counts, COUNTED_SEQS: new_updates.select("seq")}

    return commit_batches(edge_log, store, process_batch, checkpoint_dir, interval)
