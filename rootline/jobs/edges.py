"""Jobs that load, compact and validate edge updates."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from rootline import schemas
from rootline.operators.changelog import EdgeHistory, latest_by_key, split_self_parent
from rootline.operators.positions import rejected_edges
from rootline.plans.checkpoints import checkpoint
from rootline.sinks.releases import Release, publish
from rootline.sinks.store import Store, Table
from rootline.sources.lines import (
    parse_line_pairs,
    lines_to_edge_log,
    read_text_lines,
    refused_lines,
)
from rootline.sources.logs import read_log

LOADED_EDGES = Table(
    "edge_log",
    "line_no BIGINT, pair_no BIGINT, seq BIGINT, child_id STRING, parent_id STRING",
)
REJECTED_LINES = Table(
    "refused_lines", "line_no BIGINT, line STRING, n_tokens BIGINT", sorted_by="line_no"
)


def load_lines(
    spark: SparkSession, source: str, output: str, plain_text: bool = False
) -> Store:
    """Append numbered lines to a stored `edge_log`, and rejected lines to `refused_lines`.

    Lines are keyed by line number, so reloading is idempotent. Sequence numbers continue from the
    previous load, so a load fails if it would append an older line after a newer one.
    With ``plain_text`` the source is text files, numbered in filename order; later loads may add to them.
    """
    store = Store(spark, output)
    batch_id = store.next_batch_id()
    lines = (
        read_text_lines(spark, source)
        if plain_text
        else read_log(spark, source, schemas.EDGE_LINES)
    )
    last_seq = 0
    if batch_id:
        loaded = store.log(LOADED_EDGES)
        seen_lines = (
            loaded.where("pair_no = 1")
            .select("line_no")
            .union(store.log(REJECTED_LINES).select("line_no"))
        )
        lines = checkpoint(lines.join(seen_lines, "line_no", "left_anti")).df
        last_seq, last_line = loaded.agg(
            F.coalesce(F.max("seq"), F.lit(0)), F.max("line_no")
        ).first()
        if (
            late_row := parse_line_pairs(lines)
            .where(F.col("line_no") < last_line)
            .first()
        ):
            raise ValueError(
                f"Line {late_row['line_no']} is new, but the lines up to {last_line} are loaded already"
            )
    store.commit(
        batch_id,
        {
            LOADED_EDGES: lines_to_edge_log(lines, last_seq),
            REJECTED_LINES: refused_lines(lines),
        },
    )
    return store


def screen_lines(spark: SparkSession, source: str, output: str) -> Release:
    """Validate lines without loading them, writing rejected lines to `refused_lines`."""
    return publish(
        spark,
        output,
        {"refused_lines": refused_lines(read_log(spark, source, schemas.EDGE_LINES))},
    )


def screen_edges(spark: SparkSession, source: str, output: str) -> Release:
    """Validate edge updates without resolving paths, writing rejected updates to `quarantine`."""
    return publish(
        spark,
        output,
        {"quarantine": rejected_edges(read_log(spark, source, schemas.EDGE_LOG))},
    )


def route_self_parents(spark: SparkSession, source: str, output: str) -> Release:
    """Deduplicate updates, then write self-referencing edges to `self` and the rest to `other`."""
    self_parents, other_edges = split_self_parent(
        read_log(spark, source, schemas.EDGE_LOG).distinct()
    )
    return publish(spark, output, {"self": self_parents, "other": other_edges})


def compact_edge_log(spark: SparkSession, source: str, output: str) -> Release:
    """Write the latest update for each child, unchanged, to `compacted`."""
    keyed_updates = read_log(spark, source, schemas.EDGE_LOG).where(
        F.col("child_id").isNotNull()
    )
    return publish(
        spark, output, {"compacted": latest_by_key(keyed_updates, ["child_id"])}
    )


def build_edge_table(spark: SparkSession, source: str, output: str) -> Release:
    """Write each node's current parent and the sequence number at which it took effect to `edges`."""
    history = EdgeHistory.of(read_log(spark, source, schemas.EDGE_LOG))
    return publish(spark, output, {"edges": history.current_edges()})
