"""Exact, approximate and model-based queries on hierarchy edit activity."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from rootline.learning.reverts import train_revert_model
from rootline.operators import activity, estimates
from rootline.operators.impact import move_distances
from rootline.operators.lineage import resolve_history
from rootline.plans.checkpoints import new_scratch_path
from rootline.queries.dataset import load_edge_history, table, table_path
from rootline.queries.shared_sql import (
    MOVE_DELTAS,
    RESERVED,
    WITH_HISTORY,
    WITH_LINEAGE,
)

SCORED_FROM = datetime(2024, 6, 1, tzinfo=UTC)


def subtree_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up update and move counts through the hierarchy to show which subtrees are edited most."""
    history = load_edge_history(spark, data_dir)
    return activity.subtree_churn(history, resolve_history(history).lineage)


SUBTREE_CHURN_SQL = f"""{WITH_LINEAGE}
SELECT ancestor_id AS id, count(*) AS n_updates, count(*) FILTER (old_parent_id <> new_parent_id) AS n_moves,
       max(seq) AS last_seq
FROM closure JOIN steps ON closure.id = child_id GROUP BY ancestor_id HAVING max(distance) > 0"""


def move_common_ancestor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute move distances via the lowest common ancestor of the old and new parent."""
    history = load_edge_history(spark, data_dir)
    return move_distances(history.moves(), resolve_history(history).parent_lineage)


MOVE_COMMON_ANCESTOR_SQL = f"""{WITH_LINEAGE},
pairs AS (
  SELECT old_parent_id, new_parent_id, count(*) AS n_moves FROM moves
  WHERE old_parent_id NOT IN {RESERVED} AND new_parent_id NOT IN {RESERVED} GROUP BY ALL),
nearest AS (
  SELECT old_parent_id, new_parent_id, arg_min(o.ancestor_id, o.distance) AS ancestor_id,
         min(o.distance + n.distance) AS hops
  FROM pairs JOIN closure o ON o.id = old_parent_id
  LEFT JOIN closure n ON n.id = new_parent_id AND n.ancestor_id = o.ancestor_id
  WHERE coalesce(n.distance, -1) >= 0 GROUP BY old_parent_id, new_parent_id)
SELECT * FROM pairs LEFT JOIN nearest USING (old_parent_id, new_parent_id)"""


def widest_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 parents by child count, with their add and remove counts."""
    return activity.top_parents_by_child_count(
        load_edge_history(spark, data_dir).moves(), 100
    )


WIDEST_PARENTS_SQL = f"""{WITH_HISTORY},
sizes AS (SELECT parent_id, count(*) AS n_children FROM edges WHERE parent_id NOT IN {RESERVED} GROUP BY ALL),
traffic AS (
  SELECT parent_id, count(*) FILTER (is_add) AS n_added, count(*) FILTER (NOT is_add) AS n_removed
  FROM {MOVE_DELTAS} GROUP BY ALL)
SELECT parent_id, row_number() OVER (ORDER BY n_children DESC, parent_id) AS place, n_children, n_added, n_removed
FROM sizes JOIN traffic USING (parent_id) QUALIFY place <= 100"""


def flapping_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nodes that are moved back and forth between parents."""
    return activity.flapping_nodes(load_edge_history(spark, data_dir))


FLAPPING_NODES_SQL = f"""{WITH_HISTORY},
reverts AS (
  SELECT seq, true AS is_revert FROM moves WINDOW by_child AS (PARTITION BY child_id ORDER BY seq)
  QUALIFY new_parent_id = lag(old_parent_id) OVER by_child AND lag(row_no) OVER by_child > 1)
SELECT child_id, count(*) AS n_rows, count(*) FILTER (old_parent_id <> new_parent_id) AS n_moves,
       count(is_revert) AS n_reverts, count(DISTINCT new_parent_id) AS n_parents
FROM steps LEFT JOIN reverts USING (seq) GROUP BY child_id HAVING n_reverts > 0"""


def approx_hot_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the parents that account for at least 0.1% of parent references, without counting every parent."""
    return estimates.find_hot_parents(table(spark, data_dir, "edge_log"), one_in=1_000)


HOT_PARENTS_SQL = """
SELECT parent_id, count(*) AS approx_rows FROM edge_log WHERE parent_id IS NOT NULL
GROUP BY parent_id HAVING 1000 * count(*) >= (SELECT count(parent_id) FROM edge_log)"""


def approx_descendants_ever(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct descendants ever published under each category."""
    return estimates.estimate_distinct_descendants(
        table(spark, data_dir, "lineage_log")
    )


def approx_tenure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long nodes stay under a parent, at the top level or detached before moving again."""
    return estimates.tenure_quantiles(
        activity.dwell_times(load_edge_history(spark, data_dir))
    )


def move_revert_risk(
    spark: SparkSession, data_dir: str, scored_from: datetime = SCORED_FROM
) -> DataFrame:
    """Train a model on earlier edits and score each later move's risk of being reverted."""
    release = train_revert_model(
        spark,
        table_path(data_dir, "edge_log"),
        new_scratch_path(spark, "reverts"),
        scored_from,
    )
    return release.read("risks")
