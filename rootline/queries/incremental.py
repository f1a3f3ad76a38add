"""Queries that load a hierarchy from the older part of the edge log, then apply the rest as one incremental batch."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from rootline.functions.paths import is_rooted
from rootline.jobs.maintenance import (
    CLOSURE,
    HISTORY,
    StoredHierarchy,
    View,
    closure_view,
)
from rootline.jobs.published import DumpMode, dump_store
from rootline.jobs.rollback import roll_back
from rootline.operators import impact
from rootline.operators.changelog import EdgeHistory, split_at
from rootline.operators.incremental import BatchEffect
from rootline.operators.lineage import resolve_history
from rootline.plans.checkpoints import new_scratch_path
from rootline.queries import shared_sql as sql
from rootline.queries.dataset import (
    path_change_columns,
    path_columns,
    table,
    table_path,
)
from rootline.sinks.store import Store

UPDATES_FROM = datetime(2024, 6, 24, tzinfo=UTC)

_WITH_BEFORE_AND_AFTER = f"""
WITH marked AS (
  SELECT *, bool_or(sent_at >= TIMESTAMPTZ '{UPDATES_FROM}') OVER (ORDER BY seq) AS is_update FROM edge_log),
old_log AS (SELECT * FROM marked WHERE NOT is_update),
old_edges AS {sql.resolution_subquery("old_log", "edges")},
new_edges AS {sql.resolution_subquery("edge_log", "edges")},
old_paths AS (SELECT id, parents AS old_parents FROM {sql.resolution_subquery("old_log")}),
paths AS (SELECT * FROM {sql.resolution_subquery("edge_log")} LEFT JOIN old_paths USING (id))"""


def apply_edge_changes(
    spark: SparkSession, data_dir: str, updates_from: datetime = UPDATES_FROM
) -> DataFrame:
    """Merge the updates into the stored tables and return the published lineage changes."""
    store, _ = _load_and_update(spark, data_dir, updates_from)
    return store.last_changes(HISTORY).select("id", *path_change_columns())


APPLY_EDGE_CHANGES_SQL = f"""{_WITH_BEFORE_AND_AFTER}
SELECT id, {sql.PATH_CHANGE_COLUMNS} FROM paths WHERE old_parents IS DISTINCT FROM parents"""


def move_subtrees(
    spark: SparkSession, data_dir: str, updates_from: datetime = UPDATES_FROM
) -> DataFrame:
    """Apply the updates and return each re-parented node with the size of the subtree that moved with it."""
    _, effect = _load_and_update(spark, data_dir, updates_from)
    moved_df = impact.moved_subtrees(effect)
    return moved_df.select(
        "id", *path_change_columns(), "n_before", "n_after", "n_carried"
    ).drop("path_len")


MOVE_SUBTREES_SQL = f"""{_WITH_BEFORE_AND_AFTER},
counts AS (
  SELECT above AS id, count(*) FILTER (list_contains(old_parents, above)) AS n_old,
         count(*) FILTER (list_contains(parents, above)) AS n_new, count(*) AS n_either
  FROM (SELECT *, unnest(list_distinct(list_concat(parents, old_parents))) AS above FROM paths) GROUP BY above)
SELECT id, {sql.join_list_sql("old_parents")} AS old_path, {sql.join_list_sql("parents")} AS path, coalesce(n_old, 0) AS n_before,
       coalesce(n_new, 0) AS n_after, coalesce(n_old + n_new - n_either, 0) AS n_carried
FROM old_edges o JOIN new_edges n USING (child_id) JOIN paths ON paths.id = child_id LEFT JOIN counts USING (id)
WHERE o.parent_id <> n.parent_id"""


def adopt_orphans(
    spark: SparkSession, data_dir: str, updates_from: datetime = UPDATES_FROM
) -> DataFrame:
    """Apply the updates, and give the new paths at and below each missing parent that they declare."""
    _, effect = _load_and_update(spark, data_dir, updates_from)
    adopted_df = impact.adopted_orphans(effect)
    return adopted_df.select(
        "id", "placeholder_id", *path_columns(), is_rooted("parents").alias("is_rooted")
    )


ADOPT_ORPHANS_SQL = f"""{_WITH_BEFORE_AND_AFTER}
SELECT id, placeholder_id, {sql.PATH_COLUMNS}, parents[1] IS DISTINCT FROM '__undefined__' AS is_rooted
FROM (SELECT *, unnest(list_append(old_parents, id)) AS placeholder_id FROM paths WHERE old_parents IS NOT NULL)
WHERE placeholder_id IN (SELECT child_id FROM new_edges EXCEPT SELECT child_id FROM old_edges)"""


def closure_changes(
    spark: SparkSession, data_dir: str, updates_from: datetime = UPDATES_FROM
) -> DataFrame:
    """Merge the updates into a stored closure table and return the resulting changes."""
    store, _ = _load_and_update(spark, data_dir, updates_from, [closure_view])
    return store.last_changes(CLOSURE).drop("batch_id")


CLOSURE_CHANGES_SQL = f"""{_WITH_BEFORE_AND_AFTER}
SELECT ancestor_id, id,
       CASE WHEN o.distance IS NULL THEN 'insert' WHEN n.distance IS NULL THEN 'delete' ELSE 'update' END AS action,
       o.distance AS old_distance, n.distance
FROM {sql.resolution_subquery("old_log", "closure")} o FULL JOIN {sql.resolution_subquery("edge_log", "closure")} n USING (ancestor_id, id)
WHERE o.distance IS DISTINCT FROM n.distance"""


def move_precheck(
    spark: SparkSession, data_dir: str, updates_from: datetime = UPDATES_FROM
) -> DataFrame:
    """Validate each update independently against the initial hierarchy, without applying any."""
    initial_log_df, updates_df = split_at(
        table(spark, data_dir, "edge_log"), updates_from
    )
    return impact.precheck_moves(
        resolve_history(EdgeHistory.of(initial_log_df)).nodes, updates_df
    )


MOVE_PRECHECK_SQL = f"""{_WITH_BEFORE_AND_AFTER},
updates AS (SELECT DISTINCT seq, child_id, coalesce(parent_id, '__root__') AS target FROM marked WHERE is_update),
below AS (
  SELECT child_id, count(*) AS n FROM (SELECT unnest(old_parents) AS child_id FROM old_paths)
  WHERE child_id NOT IN {sql.RESERVED} GROUP BY ALL)
SELECT seq, child_id, CASE
    WHEN child_id IS NULL OR child_id IN {sql.RESERVED} THEN 'bad_child'
    WHEN child_id = target THEN 'self_parent'
    WHEN last_seq IS NOT NULL AND coalesce(stated_id, '__root__') = target THEN 'repeat'
    WHEN list_contains(old_parents, child_id) THEN 'cycle'
    WHEN target = '__root__' OR NOT list_contains(old_parents, '__undefined__') THEN 'ok'
    ELSE 'detached' END AS verdict, coalesce(n, 0) AS n_descendants
FROM updates LEFT JOIN old_edges USING (child_id) LEFT JOIN below USING (child_id) LEFT JOIN old_paths ON id = target"""


def maintained_lineage_dump(
    spark: SparkSession, data_dir: str, updates_from: datetime = UPDATES_FROM
) -> DataFrame:
    """Apply the updates and dump the store's latest lineages and full version history, with 1-based batch ids."""
    store, _ = _load_and_update(spark, data_dir, updates_from)

    def dump_lineages(mode: DumpMode) -> DataFrame:
        lines_df = dump_store(
            spark, store.root, new_scratch_path(spark, "dump"), mode
        ).read("lines")
        return lines_df.selectExpr(
            f"'{mode}' AS mode", "batch_id + 1 AS batch_id", "id", "line"
        )

    return dump_lineages("latest").union(dump_lineages("all"))


MAINTAINED_LINEAGE_DUMP_SQL = f"""{_WITH_BEFORE_AND_AFTER},
versions AS (
  SELECT 1::BIGINT AS batch_id, id, old_parents AS parents FROM old_paths
  UNION ALL SELECT 2, id, parents FROM paths WHERE old_parents IS DISTINCT FROM parents)
SELECT 'all' AS mode, batch_id, id, {sql.REPORT_LINE_COLUMN} FROM versions
UNION ALL SELECT 'latest', batch_id, id, {sql.REPORT_LINE_COLUMN} FROM versions
QUALIFY batch_id = max(batch_id) OVER (PARTITION BY id)"""


def rollback_edge_changes(
    spark: SparkSession, data_dir: str, updates_from: datetime = UPDATES_FROM
) -> DataFrame:
    """Generate compensating updates that roll back the batch, in an order that never creates a cycle."""
    release = roll_back(
        spark,
        table_path(data_dir, "edge_log"),
        new_scratch_path(spark, "rollback"),
        updates_from,
    )
    return release.read("edge_log").select(
        "child_id", "step", "current_parent_id", "parent_id"
    )


ROLLBACK_EDGE_CHANGES_SQL = f"""{_WITH_BEFORE_AND_AFTER}
SELECT id AS child_id, row_number() OVER (ORDER BY len(old_parents), id) AS step, now AS current_parent_id,
       target AS parent_id
FROM (SELECT *, coalesce(parent_id, '__undefined__') AS now, coalesce(old_parents[-1], '__root__') AS target
      FROM old_paths LEFT JOIN new_edges ON id = child_id)
WHERE target <> now"""


def _load_and_update(
    spark: SparkSession,
    data_dir: str,
    updates_from: datetime,
    views: Sequence[View] = (),
) -> tuple[Store, BatchEffect]:
    initial_log_df, updates_df = split_at(
        table(spark, data_dir, "edge_log"), updates_from
    )
    hierarchy = StoredHierarchy(
        Store(spark, new_scratch_path(spark, "hierarchy")), views
    )
    hierarchy.apply(initial_log_df)
    return hierarchy.store, hierarchy.apply(updates_df)
