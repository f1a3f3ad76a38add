"""Shared query helpers for loading input tables and formatting lineages and child sets as text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rootline import schemas
from rootline.functions.paths import array_length, path_text
from rootline.operators.changelog import EdgeHistory
from rootline.operators.children import concat_pages
from rootline.operators.nodes import build_nodes_from_history
from rootline.plans.checkpoints import SizedDataFrame, checkpoint
from rootline.sources.logs import read_log

TABLE_SCHEMAS = {
    "edge_log": schemas.EDGE_LOG,
    "source_records": schemas.SOURCE_RECORDS,
    "edge_lines": schemas.EDGE_LINES,
    "parent_transitions": schemas.MOVES,
    "child_transitions": schemas.CHILD_DELTAS,
    "child_set_log": schemas.CHILD_SET_LOG,
    "lineage_log": schemas.LINEAGE_LOG,
    "topic_records": schemas.TOPIC_RECORDS,
    "partitioned_records": schemas.PARTITIONED_RECORDS,
    "stock_updates": schemas.STOCK_UPDATES,
    "placement_log": schemas.EDGE_LOG,
    "region": "r_regionkey BIGINT",
    "nation": "n_nationkey BIGINT, n_regionkey BIGINT",
    "customer": "c_custkey BIGINT, c_nationkey BIGINT",
    "supplier": "s_suppkey BIGINT, s_nationkey BIGINT",
    "orders": "o_orderkey BIGINT, o_custkey BIGINT, o_totalprice DOUBLE",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory with its declared schema."""
    return read_log(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def load_edge_history(spark: SparkSession, data_dir: str) -> EdgeHistory:
    """Load and normalize ``edge_log``."""
    return EdgeHistory.of(table(spark, data_dir, "edge_log"))


def load_final_nodes(spark: SparkSession, data_dir: str) -> SizedDataFrame:
    """Build and checkpoint the node table as of the end of ``edge_log``."""
    return checkpoint(build_nodes_from_history(load_edge_history(spark, data_dir)))


def path_columns() -> list[Column]:
    """Return the ``path`` and ``path_len`` columns derived from ``parents``."""
    return [
        path_text("parents").alias("path"),
        array_length("parents").alias("path_len"),
    ]


def path_change_columns() -> list[Column]:
    """Return the ``old_path``, ``path`` and ``path_len`` columns derived from ``old_parents`` and ``parents``."""
    return [path_text("old_parents").alias("old_path"), *path_columns()]


def merge_child_set_pages(pages_df: DataFrame) -> DataFrame:
    """Merge each parent's pages into one row with comma-separated ``children`` and the count ``n_children``."""
    return concat_pages(pages_df, F.array_join("children", ","))


def child_set_columns() -> list[Column]:
    """Return ``children`` as comma-separated text and its element count as ``n_children``."""
    return [
        F.array_join("children", ",").alias("children"),
        array_length("children").alias("n_children"),
    ]
