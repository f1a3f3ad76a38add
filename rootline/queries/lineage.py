"""Queries that resolve current, point-in-time and historical lineage."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rootline.functions.clock import utc_month
from rootline.functions.paths import is_rooted, top_ancestor
from rootline.jobs import resolve as jobs
from rootline.jobs.exports import export_report
from rootline.operators import lineage, timeline
from rootline.operators.changelog import filter_sent_before
from rootline.plans.checkpoints import checkpoint, new_scratch_path
from rootline.queries import shared_sql as sql
from rootline.queries.dataset import load_edge_history, path_columns, table, table_path

AS_OF = datetime(2024, 3, 1, tzinfo=UTC)


def resolve_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every node's full ancestor path, marking orphans, self-parents and cycles."""
    release = jobs.resolve_edge_log(
        spark, table_path(data_dir, "edge_log"), new_scratch_path(spark, "resolved")
    )
    return release.read("lineage").select("id", *path_columns())


RESOLVE_LINEAGE_SQL = f"{sql.WITH_LINEAGE} SELECT id, {sql.PATH_COLUMNS} FROM lineage"


def resolve_lineage_skip_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve lineage from source records, skipping null values as tombstones instead of mapping them to the root."""
    source_path = table_path(data_dir, "source_records")
    release = jobs.resolve_records(
        spark, source_path, new_scratch_path(spark, "resolved"), null_parent="ignore"
    )
    return release.read("lineage").select("id", *path_columns())


RESOLVE_LINEAGE_SKIP_TOMBSTONES_SQL = f"""
WITH stated AS (SELECT * FROM {sql.DECODED_RECORDS} WHERE parent_id IS NOT NULL)
SELECT id, {sql.PATH_COLUMNS} FROM {sql.resolution_subquery("stated")}"""


def lineage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the edge log into a text report with one line per node."""
    return export_report(
        spark, table_path(data_dir, "edge_log"), new_scratch_path(spark, "report")
    ).read("lines")


LINEAGE_REPORT_SQL = (
    f"{sql.WITH_LINEAGE} SELECT id, {sql.REPORT_LINE_COLUMN} FROM lineage"
)


def lineage_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = AS_OF
) -> DataFrame:
    """Reconstruct the hierarchy from updates sent before ``moment``, including late-arriving ones."""
    updates = filter_sent_before(table(spark, data_dir, "edge_log"), moment)
    return lineage.resolve_lineage(updates).select("id", *path_columns())


LINEAGE_AS_OF_SQL = f"""
WITH stated AS (SELECT * FROM edge_log WHERE sent_at < TIMESTAMPTZ '{AS_OF}')
SELECT id, {sql.PATH_COLUMNS} FROM {sql.resolution_subquery("stated")}"""


def lineage_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's path history as ``seq`` validity intervals, for point-in-time joins with fact tables."""
    intervals = timeline.lineage_intervals(load_edge_history(spark, data_dir))
    return intervals.select("id", "from_seq", "to_seq", *path_columns())


_WITH_TIMELINE = f"""{sql.WITH_HISTORY},
starts AS (
  SELECT child_id AS id, new_parent_id AS parent_id, seq FROM steps WHERE row_no = 1 OR old_parent_id <> new_parent_id
  UNION ALL SELECT n.new_parent_id, '__undefined__', min(n.seq)
  FROM kept n ANTI JOIN steps d ON d.row_no = 1 AND d.child_id = n.new_parent_id AND d.seq < n.seq
  WHERE n.new_parent_id NOT IN {sql.RESERVED} GROUP BY n.new_parent_id),
runs AS (SELECT *, lead(seq, 1, 9223372036854775807) OVER (PARTITION BY id ORDER BY seq) AS end_seq FROM starts),
walks(id, low, high, up, passed, seqs) AS (
  SELECT id, seq, end_seq, parent_id, [id], [seq] FROM runs
  UNION ALL
  SELECT w.id, greatest(low, seq), least(high, end_seq), parent_id, list_append(passed, r.id), list_append(seqs, seq)
  FROM walks w JOIN runs r ON r.id = up AND seq < high AND low < end_seq WHERE NOT list_contains(passed, up)),
pieces AS (
  SELECT id, low, list_reverse(CASE up
      WHEN '__root__' THEN passed[2:]
      WHEN '__undefined__' THEN list_append(passed[2:], up)
      ELSE list_append(passed[2:list_position(seqs, list_max(seqs[list_position(passed, up):]))], '__undefined__')
    END) AS parents
  FROM walks WHERE up IN {sql.RESERVED} OR list_contains(passed, up)),
changed AS (SELECT * FROM pieces QUALIFY parents IS DISTINCT FROM lag(parents) OVER (PARTITION BY id ORDER BY low))"""

LINEAGE_VALIDITY_INTERVALS_SQL = f"""{_WITH_TIMELINE}
SELECT id, low AS from_seq, lead(low) OVER (PARTITION BY id ORDER BY low) AS to_seq, {sql.PATH_COLUMNS} FROM changed"""


def lineage_rewrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored lineages each update rewrites, to measure write amplification for downstream consumers."""
    return timeline.count_lineage_rewrites(
        timeline.lineage_intervals(load_edge_history(spark, data_dir))
    )


LINEAGE_REWRITES_SQL = f"""
SELECT to_seq AS seq, count(*) AS n_rewritten, max(path_len) AS longest_path
FROM ({LINEAGE_VALIDITY_INTERVALS_SQL}) WHERE to_seq IS NOT NULL GROUP BY to_seq"""


def updates_by_tree_at_the_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count updates by month and tree, using the tree the node belonged to immediately after each update."""
    history = load_edge_history(spark, data_dir)
    updates = history.updates.select(
        F.col("child_id").alias("id"), "seq", utc_month("sent_at").alias("sent_month")
    )
    # The first two elements of a lineage identify its tree, so drop the rest before the join.
    prefix_intervals = timeline.lineage_intervals(history).withColumn(
        "parents", F.slice("parents", 1, 2)
    )
    updates_with_lineage = timeline.with_lineage_at(
        updates.distinct(), checkpoint(prefix_intervals)
    )
    tree_columns = (
        top_ancestor("parents", "id").alias("top_id"),
        is_rooted("parents").alias("is_rooted"),
    )
    return updates_with_lineage.groupBy("sent_month", *tree_columns).agg(
        F.count("*").alias("n_updates")
    )


UPDATES_BY_TREE_AT_THE_TIME_SQL = f"""{_WITH_TIMELINE}
SELECT strftime(sent_at AT TIME ZONE 'UTC', '%Y%m')::BIGINT AS sent_month, ({sql.CHAIN_EXPR})[1] AS top_id,
       parents[1] IS DISTINCT FROM '__undefined__' AS is_rooted, count(*) AS n_updates
FROM kept ASOF JOIN changed ON child_id = id AND seq >= low GROUP BY ALL"""


def lineage_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seed lineages, which need no ancestor lookup: top-level nodes, self-parents and placeholders."""
    return lineage.get_lineage_seeds(table(spark, data_dir, "edge_log")).select(
        "id", "origin", *path_columns()
    )


LINEAGE_SEEDS_SQL = f"""{sql.WITH_LINEAGE}
SELECT id, CASE WHEN child_id IS NULL THEN 'placeholder' WHEN stated_id = id THEN 'self_parent'
                WHEN parent_id = '__root__' THEN 'root' END AS origin, {sql.PATH_COLUMNS}
FROM heads LEFT JOIN edges ON id = child_id WHERE origin IS NOT NULL"""


def self_parent_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detached lineage of each node whose latest update makes it its own parent."""
    return (
        lineage_seeds(spark, data_dir)
        .where(F.col("origin") == "self_parent")
        .drop("origin")
    )


SELF_PARENT_LINEAGE_SQL = f"""{sql.WITH_HISTORY}
SELECT child_id AS id, '__undefined__' AS path, 1::BIGINT AS path_len FROM edges WHERE stated_id = child_id"""


def rebuild_lineage_from_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the lineage table from the compacted log of published moves."""
    source_path = table_path(data_dir, "parent_transitions")
    release = jobs.recover_from_moves(
        spark, source_path, new_scratch_path(spark, "recovered")
    )
    return release.read("lineage").select("id", *path_columns())


REBUILD_LINEAGE_FROM_MOVES_SQL = f"""
WITH RECURSIVE
kept AS (SELECT * FROM parent_transitions WHERE child_id NOT IN {sql.RESERVED}),
edges AS (
  SELECT child_id, max(seq) AS since_seq,
         arg_max(if(new_parent_id = child_id, '__undefined__', coalesce(new_parent_id, '__root__')), seq) AS parent_id
  FROM kept GROUP BY child_id),
named AS (
  SELECT DISTINCT id FROM (SELECT unnest([old_parent_id, new_parent_id]) AS id FROM kept)
  WHERE id NOT IN {sql.RESERVED}),
{sql.LINEAGE_CTES}
SELECT id, {sql.PATH_COLUMNS} FROM lineage"""
