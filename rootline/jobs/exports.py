"""Jobs that export an edge log as tables for reporting tools and other hierarchies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rootline import schemas
from rootline.functions.paths import report_line
from rootline.learning.placement import suggest_parents
from rootline.operators.changelog import EdgeHistory
from rootline.operators.closure import ancestor_closure
from rootline.operators.lineage import resolve_history
from rootline.operators.shape import extract_subtree, flatten_levels
from rootline.operators.timeline import lineage_intervals
from rootline.plans.checkpoints import checkpoint
from rootline.sinks.releases import Release, publish
from rootline.sources.logs import as_edge_log, read_log


def export_closure(spark: SparkSession, source: str, output: str) -> Release:
    """Write every ancestor-descendant pair, with its distance, to `closure`."""
    return publish(
        spark, output, {"closure": ancestor_closure(_lineage(spark, source))}
    )


def export_levels(
    spark: SparkSession, source: str, output: str, n_levels: int = 5
) -> Release:
    """Write a `dimension` table with one column for each of the top levels."""
    return publish(
        spark, output, {"dimension": flatten_levels(_lineage(spark, source), n_levels)}
    )


def export_subtree(
    spark: SparkSession, source: str, output: str, top_id: str
) -> Release:
    """Write a node's subtree as a reloadable `edge_log`, along with its `lineage`."""
    subtree = checkpoint(extract_subtree(_lineage(spark, source), top_id)).df
    edge_log = as_edge_log(subtree.select(F.col("id").alias("child_id"), "parent_id"))
    return publish(spark, output, {"edge_log": edge_log, "lineage": subtree})


def export_report(spark: SparkSession, source: str, output: str) -> Release:
    """Write one line per node to a text `report` and to a `lines` table keyed by id."""
    lines = checkpoint(
        _lineage(spark, source).select("id", report_line("id", "parents").alias("line"))
    ).df
    return publish(
        spark, output, {"lines": lines, "report": lines.select("line").write.text}
    )


def export_intervals(spark: SparkSession, source: str, output: str) -> Release:
    """Write each node's parent and path history to `parent_intervals` and `lineage_intervals`."""
    history = _read_edge_history(spark, source)
    tables = {
        "parent_intervals": history.parent_versions(),
        "lineage_intervals": lineage_intervals(history),
    }
    return publish(spark, output, tables)


def export_suggestions(
    spark: SparkSession, source: str, output: str, n_suggestions: int = 3
) -> Release:
    """Write candidate parents for each detached subtree to `suggestions`."""
    return publish(
        spark,
        output,
        {
            "suggestions": suggest_parents(
                _read_edge_history(spark, source), n_suggestions
            )
        },
    )


def _read_edge_history(spark: SparkSession, source: str) -> EdgeHistory:
    return EdgeHistory.of(read_log(spark, source, schemas.EDGE_LOG))


def _lineage(spark: SparkSession, source: str) -> DataFrame:
    return resolve_history(_read_edge_history(spark, source)).lineage
