"""Queries over text lines of child-parent pairs."""

from pyspark.sql import DataFrame, SparkSession

from rootline.functions.paths import report_line
from rootline.jobs.edges import LOADED_EDGES, load_lines, screen_lines
from rootline.jobs.resolve import report_from_lines
from rootline.plans.checkpoints import new_scratch_path
from rootline.queries.dataset import table_path
from rootline.queries.shared_sql import (
    REPORT_LINE_COLUMN,
    LINE_PAIRS,
    LINE_TOKENS,
    resolution_subquery,
)


def edge_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lines into an ordered edge log, rejecting those with an odd number of tokens."""
    store = load_lines(
        spark, table_path(data_dir, "edge_lines"), new_scratch_path(spark, "loaded")
    )
    return store.log(LOADED_EDGES).drop("batch_id")


EDGE_LINES_INGEST_SQL = f"SELECT * FROM {LINE_PAIRS}"


def edge_lines_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that contain an incomplete child-parent pair."""
    release = screen_lines(
        spark, table_path(data_dir, "edge_lines"), new_scratch_path(spark, "refused")
    )
    return release.read("refused_lines")


EDGE_LINES_REJECTS_SQL = f"SELECT line_no, line, len(tokens) AS n_tokens FROM {LINE_TOKENS} WHERE n_tokens % 2 = 1"


def lines_to_lineage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve lines of child-parent pairs into a text report with one line per node."""
    release = report_from_lines(
        spark, table_path(data_dir, "edge_lines"), new_scratch_path(spark, "report")
    )
    return release.read("lineage").select(
        "id", report_line("id", "parents").alias("line")
    )


LINES_TO_LINEAGE_REPORT_SQL = (
    f"SELECT id, {REPORT_LINE_COLUMN} FROM {resolution_subquery(LINE_PAIRS)}"
)
