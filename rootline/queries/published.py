"""Queries that dump, propagate, audit and repair published data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rootline.functions.paths import acyclic_breadcrumb, array_length, report_line
from rootline.jobs import published as jobs
from rootline.operators import audit, propagation
from rootline.plans.checkpoints import checkpoint, new_scratch_path
from rootline.queries import shared_sql as sql
from rootline.queries.dataset import (
    path_change_columns,
    path_columns,
    child_set_columns,
    table,
    table_path,
)

_CANDIDATES = f"""(
  SELECT parent_id, unnest(members) AS id, list_append(s.parents, parent_id) AS parents
  FROM {sql.LATEST_CHILD_SETS} JOIN {sql.LATEST_LINEAGE} s ON s.id = parent_id
  WHERE NOT list_contains(s.parents, parent_id))"""


def lineage_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump the latest published lineage of every node as a table and a text report."""
    release = jobs.dump_snapshot(
        spark, table_path(data_dir, "lineage_log"), new_scratch_path(spark, "snapshot")
    )
    line = report_line("id", "parents").alias("line")
    return release.read("snapshot").select(
        "id", "seq", array_length("parents").alias("path_len"), line
    )


LINEAGE_SNAPSHOT_SQL = f"SELECT id, seq, len(parents) AS path_len, {sql.REPORT_LINE_COLUMN} FROM {sql.LATEST_LINEAGE}"


def lineage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump every retained lineage version as a text report in log order."""
    release = jobs.dump_history(
        spark, table_path(data_dir, "lineage_log"), new_scratch_path(spark, "history")
    )
    return release.read("lines").select("seq", "line_no", "id", "line")


LINEAGE_HISTORY_SQL = f"""
SELECT seq, row_number() OVER (ORDER BY seq) AS line_no, id, {sql.REPORT_LINE_COLUMN} FROM (SELECT DISTINCT * FROM lineage_log)"""


def lineage_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the node's own id to each published lineage, rejecting appends that would create a cycle."""
    versions = table(spark, data_dir, "lineage_log").distinct()
    extended = versions.withColumn("parents", acyclic_breadcrumb("parents", "id"))
    return extended.select(
        "seq", "id", F.col("parents").isNull().alias("is_refused"), *path_columns()
    )


LINEAGE_APPEND_SQL = f"""
SELECT seq, id, is_refused, {sql.PATH_COLUMNS} FROM (
  SELECT DISTINCT seq, id, list_contains(l.parents, id) AS is_refused,
         if(is_refused, NULL, list_append(l.parents, id)) AS parents FROM lineage_log l)"""


def children_with_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each node's current child set with its published lineage."""
    joined = propagation.join_children_with_lineage(
        _load_child_sets(spark, data_dir), _load_stored_lineage(spark, data_dir)
    )
    return joined.select("id", *path_columns(), *child_set_columns())


CHILDREN_WITH_LINEAGE_SQL = f"""
SELECT id, {sql.PATH_COLUMNS}, {sql.CHILD_SET_COLUMNS} FROM {sql.LATEST_LINEAGE} JOIN {sql.LATEST_CHILD_SETS} ON id = parent_id"""


def propagate_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate published lineages to direct children, excluding parents that fail the cycle check."""
    source_paths = (
        table_path(data_dir, "child_set_log"),
        table_path(data_dir, "lineage_log"),
    )
    release = jobs.propagate_once(
        spark, *source_paths, new_scratch_path(spark, "propagated")
    )
    return release.read("candidates").select("parent_id", "id", *path_columns())


PROPAGATE_LINEAGE_SQL = f"SELECT parent_id, id, {sql.PATH_COLUMNS} FROM {_CANDIDATES}"


def changed_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the propagated lineages that are new or differ from the published ones."""
    stored = checkpoint(_load_stored_lineage(spark, data_dir))
    candidates = propagation.propagate_to_children(
        propagation.materialize_children_with_lineage(
            _load_child_sets(spark, data_dir), stored.df
        )
    )
    return propagation.filter_changed_lineage(candidates, stored).select(
        "parent_id", "id", *path_change_columns()
    )


CHANGED_LINEAGE_SQL = f"""
SELECT parent_id, id, {sql.PATH_CHANGE_COLUMNS}
FROM {_CANDIDATES} LEFT JOIN (SELECT id, parents AS old_parents FROM {sql.LATEST_LINEAGE}) USING (id)
WHERE old_parents IS DISTINCT FROM parents"""


def published_lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-check the published lineages for cyclic, malformed, dangling and stale paths."""
    release = jobs.audit_lineage(
        spark, table_path(data_dir, "lineage_log"), new_scratch_path(spark, "audit")
    )
    return release.read("findings")


PUBLISHED_LINEAGE_AUDIT_SQL = f"""
SELECT n.id, n.seq, n.parents[-1] AS parent_id, CASE
    WHEN list_contains(n.parents, n.id) THEN 'own_id'
    WHEN list_contains(n.parents, '__root__') OR list_contains(n.parents[2:], '__undefined__')
      THEN 'misplaced_reserved'
    WHEN parent_id NOT IN {sql.RESERVED} AND p.id IS NULL THEN 'parent_unpublished'
    WHEN parent_id NOT IN {sql.RESERVED} AND list_append(p.parents, p.id) <> n.parents THEN 'stale' END AS fault
FROM {sql.LATEST_LINEAGE} n LEFT JOIN {sql.LATEST_LINEAGE} p ON p.id = n.parents[-1] WHERE fault IS NOT NULL"""


def published_lineage_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the published lineages from each node's parent and return the corrections."""
    release = jobs.repair_lineage(
        spark, table_path(data_dir, "lineage_log"), new_scratch_path(spark, "repair")
    )
    return release.read("corrections").select("id", *path_change_columns())


PUBLISHED_LINEAGE_REPAIR_SQL = f"""
WITH RECURSIVE
edges AS (
  SELECT id AS child_id, seq AS since_seq, parents AS old_parents,
         if(parents[-1] = id, '__undefined__', coalesce(parents[-1], '__root__')) AS parent_id
  FROM {sql.LATEST_LINEAGE} WHERE id NOT IN {sql.RESERVED}),
named AS (SELECT DISTINCT parent_id AS id FROM edges WHERE parent_id NOT IN {sql.RESERVED}),
{sql.LINEAGE_CTES}
SELECT id, {sql.PATH_CHANGE_COLUMNS} FROM lineage LEFT JOIN edges ON id = child_id WHERE old_parents IS DISTINCT FROM parents"""


def child_set_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nodes that the published child sets list under multiple parents, no parent or the wrong parent."""
    return audit.find_child_set_conflicts(
        _load_child_sets(spark, data_dir), _load_stored_lineage(spark, data_dir)
    )


CHILD_SET_CONFLICTS_SQL = f"""
WITH listed AS (
  SELECT id, count(*) AS n, min(parent_id) AS set_parent_id
  FROM (SELECT parent_id, unnest(members) AS id FROM {sql.LATEST_CHILD_SETS} WHERE parent_id NOT IN {sql.RESERVED})
  GROUP BY id),
compared AS (
  SELECT id, coalesce(n, 0) AS n_sets, set_parent_id,
         if(parents[-1] IN {sql.RESERVED}, NULL, parents[-1]) AS lineage_parent_id
  FROM listed FULL JOIN {sql.LATEST_LINEAGE} USING (id))
SELECT id, CASE WHEN n_sets > 1 THEN 'several_sets' WHEN n_sets = 0 THEN 'no_set' ELSE 'other_parent' END AS conflict,
       n_sets, set_parent_id, lineage_parent_id
FROM compared WHERE n_sets > 1 OR set_parent_id IS DISTINCT FROM lineage_parent_id"""


def transition_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or duplicate records in the log of published moves."""
    return audit.find_chain_breaks(table(spark, data_dir, "parent_transitions"))


TRANSITION_CHAIN_BREAKS_SQL = """
WITH filled AS (
  SELECT DISTINCT seq, child_id, coalesce(old_parent_id, '__undefined__') AS old_parent_id,
         coalesce(new_parent_id, '__root__') AS new_parent_id FROM parent_transitions),
paired AS (
  SELECT *, lag(new_parent_id, 1, '__undefined__') OVER by_child AS expected_parent_id,
         lag(old_parent_id) OVER by_child AS previous_old, lag(seq) OVER by_child AS previous_seq
  FROM filled WINDOW by_child AS (PARTITION BY child_id ORDER BY seq))
SELECT seq, child_id, old_parent_id, expected_parent_id, previous_seq, CASE
    WHEN previous_seq IS NULL THEN 'no_start'
    WHEN old_parent_id = previous_old AND new_parent_id = expected_parent_id THEN 'retry' ELSE 'gap' END AS kind
FROM paired WHERE old_parent_id <> expected_parent_id"""


def _load_child_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return propagation.get_latest_child_sets(table(spark, data_dir, "child_set_log"))


def _load_stored_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    return propagation.get_latest_lineage(table(spark, data_dir, "lineage_log"))
