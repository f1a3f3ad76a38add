"""Jobs that resolve a full hierarchy from a log."""

from collections.abc import Mapping
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rootline import schemas
from rootline.functions.paths import report_line
from rootline.operators.changelog import (
    EdgeHistory,
    NullParent,
    current_edge_aggregates,
    rejected_updates,
)
from rootline.operators.children import child_deltas, paginate_child_sets, memberships
from rootline.operators.incremental import EDGE_FIELDS
from rootline.operators.lineage import Resolution, resolve_history, resolve_nodes
from rootline.operators.nodes import build_node_table
from rootline.operators.recovery import rebuild_from_moves
from rootline.plans.checkpoints import checkpoint
from rootline.sinks.releases import Release, publish
from rootline.sources import records
from rootline.sources.lines import lines_to_edge_log, read_text_lines, refused_lines
from rootline.sources.logs import read_log


@dataclass(frozen=True)
class OutputNames:
    """Names of the four published topics, also used as their output directory names."""

    moves: str = records.MOVES_TOPIC.name
    deltas: str = records.DELTAS_TOPIC.name
    children: str = records.CHILDREN_TOPIC.name
    lineage: str = records.LINEAGE_TOPIC.name

    def __post_init__(self) -> None:
        names = (*astuple(self), "quarantine")
        if len(set(names)) < len(names) or not all(
            name[:1].isalnum() and "/" not in name for name in names
        ):
            raise ValueError(
                f"Output names must be different folder names that start with a letter or digit: {names}"
            )


def resolve_edge_log(
    spark: SparkSession, source: str, output: str, null_parent: NullParent = "root"
) -> Release:
    """Resolve an edge log into a `lineage` table, with rejected updates and cycle cuts in `quarantine`."""
    return publish(
        spark,
        output,
        _lineage_tables(read_log(spark, source, schemas.EDGE_LOG), null_parent),
    )


def resolve_records(
    spark: SparkSession, source: str, output: str, null_parent: NullParent = "root"
) -> Release:
    """Resolve raw keyed records into `lineage` and `quarantine` tables."""
    edge_log = records.decode_edges(read_log(spark, source, schemas.SOURCE_RECORDS))
    return publish(spark, output, _lineage_tables(edge_log, null_parent))


def report_from_lines(
    spark: SparkSession, source: str, output: str, plain_text: bool = False
) -> Release:
    """Resolve lines of child-parent pairs into a text `report`, plus `lineage` and `quarantine` tables.

    The source is a table of numbered lines or, with ``plain_text``, text files. Lines with an odd
    number of tokens are written to `refused_lines`.
    """
    lines = (
        read_text_lines(spark, source)
        if plain_text
        else read_log(spark, source, schemas.EDGE_LINES)
    )
    tables = _lineage_tables(checkpoint(lines_to_edge_log(lines)).df, "root")
    report = tables["lineage"].select(report_line("id", "parents"))
    return publish(
        spark,
        output,
        {**tables, "refused_lines": refused_lines(lines), "report": report.write.text},
    )


def backfill_topics(
    spark: SparkSession,
    source: str,
    output: str,
    names: OutputNames | None = None,
    null_parent: NullParent = "root",
) -> Release:
    """Replay raw keyed records in one batch and publish moves, child deltas, child sets and lineages.

    Each topic is written as a directory of keyed records. Topics that consumers read as tables are
    compacted to the latest record per key. Rejected records are written to `quarantine`.
    """
    names = names or OutputNames()
    edge_log = records.decode_edges(read_log(spark, source, schemas.SOURCE_RECORDS))
    history = EdgeHistory.of(
        edge_log.select("seq", "child_id", "parent_id"), null_parent
    )
    changes = checkpoint(history.changes()).df
    parent_ids = changes.select(F.col("new_parent_id").alias("parent_id"))
    old_parent = F.max_by("old_parent_id", "seq").alias("old_parent_id")
    nodes = checkpoint(
        build_node_table(
            changes.groupBy("child_id").agg(*current_edge_aggregates(), old_parent),
            parent_ids,
        )
    )
    resolved = resolve_nodes(nodes)

    latest_moves = nodes.df.dropna(subset="since_seq").selectExpr(
        "since_seq AS seq",
        "id AS child_id",
        "old_parent_id",
        "parent_id AS new_parent_id",
    )
    deltas = child_deltas(changes)
    topics = {
        names.moves: records.encode_records(latest_moves, records.MOVES_TOPIC),
        names.deltas: records.encode_records(deltas, records.DELTAS_TOPIC),
        names.children: records.encode_child_sets(
            paginate_child_sets(checkpoint(memberships(deltas)))
        ),
        names.lineage: records.encode_records(
            records.with_sentinel_seq(resolved.lineage), records.LINEAGE_TOPIC
        ),
    }
    return publish(
        spark, output, {**topics, "quarantine": _quarantine(edge_log, resolved)}
    )


def recover_from_moves(spark: SparkSession, source: str, output: str) -> Release:
    """Recover `edges` and `lineage` tables from the compacted log of published moves."""
    nodes = rebuild_from_moves(read_log(spark, source, schemas.MOVES))
    edges = nodes.dropna(subset="last_seq").select(
        F.col("id").alias("child_id"), *EDGE_FIELDS, "cut_id"
    )
    return publish(
        spark, output, {"edges": edges, "lineage": nodes.select("id", "parents")}
    )


def _lineage_tables(
    edge_log: DataFrame, null_parent: NullParent
) -> Mapping[str, DataFrame]:
    resolved = resolve_history(EdgeHistory.of(edge_log, null_parent))
    return {"lineage": resolved.lineage, "quarantine": _quarantine(edge_log, resolved)}


def _quarantine(edge_log: DataFrame, resolved: Resolution) -> DataFrame:
    return rejected_updates(edge_log).unionByName(resolved.cuts)
