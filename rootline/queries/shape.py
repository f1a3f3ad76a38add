"""Queries that compute metrics on the resolved hierarchy and reshape it for reporting."""

from pyspark.sql import DataFrame, SparkSession

from rootline.jobs import exports
from rootline.operators import shape
from rootline.operators.lineage import resolve_lineage
from rootline.operators.positions import tree_positions
from rootline.plans.checkpoints import new_scratch_path
from rootline.queries.dataset import load_final_nodes, path_columns, table, table_path
from rootline.queries.shared_sql import PATH_COLUMNS, WITH_LINEAGE

SUBTREE_ROOT_ID = "shared:backlog"

_WITH_FAN_OUT = f"""{WITH_LINEAGE},
fan_out AS (SELECT ancestor_id AS id, count(*) FILTER (distance = 1) AS n FROM closure GROUP BY ancestor_id)"""


def ancestor_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the closure (bridge) table of all ancestor-descendant pairs."""
    release = exports.export_closure(
        spark, table_path(data_dir, "edge_log"), new_scratch_path(spark, "closure")
    )
    return release.read("closure")


ANCESTOR_CLOSURE_SQL = f"{WITH_LINEAGE} SELECT * FROM closure"


def subtree_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's child, descendant and leaf counts and its subtree height."""
    return shape.compute_subtree_sizes(
        resolve_lineage(table(spark, data_dir, "edge_log"))
    )


SUBTREE_SIZES_SQL = f"""{_WITH_FAN_OUT}
SELECT ancestor_id AS id, count(*) FILTER (distance = 1) AS n_children, count(*) - 1 AS n_descendants,
       count(*) FILTER (distance > 0 AND n = 0) AS n_leaves, max(distance) AS height
FROM closure JOIN fan_out USING (id) GROUP BY ancestor_id"""


def top_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's top-level ancestor and depth without building paths."""
    return tree_positions(load_final_nodes(spark, data_dir)).select(
        "id", "top_id", "depth", "is_rooted"
    )


TOP_ANCESTORS_SQL = f"{WITH_LINEAGE} SELECT id, chain[1] AS top_id, len(chain) - 1 AS depth, is_rooted FROM chains"


def subtree_extract(
    spark: SparkSession, data_dir: str, top_id: str = SUBTREE_ROOT_ID
) -> DataFrame:
    """Export the subtree rooted at ``top_id`` as a standalone hierarchy."""
    release = exports.export_subtree(
        spark,
        table_path(data_dir, "edge_log"),
        new_scratch_path(spark, "subtree"),
        top_id,
    )
    return release.read("lineage").select("id", "parent_id", *path_columns())


SUBTREE_EXTRACT_SQL = f"""{WITH_LINEAGE}
SELECT id, coalesce(parents[-1], '__root__') AS parent_id, {PATH_COLUMNS} FROM (
  SELECT id, chain[list_position(chain, '{SUBTREE_ROOT_ID}'):len(chain) - 1] AS parents
  FROM chains WHERE list_contains(chain, '{SUBTREE_ROOT_ID}'))"""


def flatten_levels(spark: SparkSession, data_dir: str, n_levels: int = 5) -> DataFrame:
    """Flatten the ragged hierarchy into a dimension table with one column per level."""
    release = exports.export_levels(
        spark,
        table_path(data_dir, "edge_log"),
        new_scratch_path(spark, "levels"),
        n_levels,
    )
    return release.read("dimension")


FLATTEN_LEVELS_SQL = f"""{_WITH_FAN_OUT}
SELECT id, chain[1] AS level_1, chain[2] AS level_2, chain[3] AS level_3, chain[4] AS level_4, chain[5] AS level_5,
       if(len(chain) > 5, array_to_string(chain[6:], '/'), NULL) AS deeper, n = 0 AS is_leaf, is_rooted
FROM chains JOIN fan_out USING (id)"""


def nested_set_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign nested set numbers within each tree in depth-first order, so every subtree is a contiguous range."""
    return shape.compute_nested_set_numbers(
        resolve_lineage(table(spark, data_dir, "edge_log"))
    )


NESTED_SET_NUMBERS_SQL = f"""{WITH_LINEAGE},
sizes AS (SELECT ancestor_id AS id, count(*) AS n FROM closure GROUP BY ancestor_id)
SELECT id, chain[1] AS top_id, 2 * row_number() OVER (PARTITION BY chain[1] ORDER BY chain) - len(chain) AS lft,
       lft + 2 * n - 1 AS rgt
FROM chains JOIN sizes USING (id)"""


def hierarchy_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile node counts, leaf counts and fan-out by depth, separately for rooted and detached trees."""
    return shape.profile_hierarchy(tree_positions(load_final_nodes(spark, data_dir)))


HIERARCHY_PROFILE_SQL = f"""{_WITH_FAN_OUT}
SELECT is_rooted, len(chain) - 1 AS depth, count(*) AS n_nodes, count(*) FILTER (n = 0) AS n_leaves,
       max(n) AS max_children, avg(n) FILTER (n > 0) AS mean_children
FROM chains JOIN fan_out USING (id) GROUP BY ALL"""
