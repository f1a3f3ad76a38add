"""Queries on child add and remove events and the resulting child sets."""

from pyspark.sql import DataFrame, SparkSession

from rootline.jobs.published import build_child_sets
from rootline.operators import children
from rootline.plans.checkpoints import new_scratch_path
from rootline.queries.dataset import (
    path_columns,
    child_set_columns,
    table,
    table_path,
    merge_child_set_pages,
)
from rootline.queries.shared_sql import (
    MOVE_DELTAS,
    CHILD_SET_COLUMNS,
    child_sets_subquery,
)

LISTING_PAGE_SIZE = 100


def child_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each published move into a remove event for the old parent and an add event for the new one."""
    deltas_df = children.child_deltas(
        table(spark, data_dir, "parent_transitions").distinct()
    )
    return deltas_df.select("seq", "is_add", "parent_id", "child_id")


CHILD_DELTAS_SQL = f"""
WITH filled AS (
  SELECT DISTINCT seq, child_id, coalesce(old_parent_id, '__undefined__') AS old_parent_id,
         coalesce(new_parent_id, '__root__') AS new_parent_id FROM parent_transitions),
moves AS (SELECT * FROM filled WHERE old_parent_id <> new_parent_id)
SELECT * FROM {MOVE_DELTAS}"""


def root_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an empty lineage whenever a node is added at the top level."""
    return children.root_lineage(table(spark, data_dir, "child_transitions")).select(
        "seq", "id", *path_columns()
    )


ROOT_LINEAGE_SQL = """
SELECT DISTINCT seq, child_id AS id, '' AS path, 0::BIGINT AS path_len
FROM child_transitions WHERE parent_id = '__root__' AND is_add"""


def child_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate add and remove events into the current child sets, one row per parent."""
    release = build_child_sets(
        spark,
        table_path(data_dir, "child_transitions"),
        new_scratch_path(spark, "sets"),
    )
    return merge_child_set_pages(release.read("child_sets"))


CHILD_SETS_SQL = f"SELECT parent_id, {CHILD_SET_COLUMNS} FROM {child_sets_subquery('child_transitions')}"


def child_set_pages(
    spark: SparkSession, data_dir: str, page_size: int = LISTING_PAGE_SIZE
) -> DataFrame:
    """Paginate each parent's children, for sets too large for a single record."""
    source_path = table_path(data_dir, "child_transitions")
    release = build_child_sets(
        spark, source_path, new_scratch_path(spark, "pages"), page_size
    )
    return release.read("child_sets").select("parent_id", "page", *child_set_columns())


CHILD_SET_PAGES_SQL = f"""
WITH starts AS (
  SELECT parent_id, members AS everyone, unnest(range(0, greatest(len(members), 1), {LISTING_PAGE_SIZE})) AS skipped
  FROM {child_sets_subquery("child_transitions")}),
pages AS (SELECT *, everyone[skipped + 1:skipped + {LISTING_PAGE_SIZE}] AS members FROM starts)
SELECT parent_id, skipped // {LISTING_PAGE_SIZE} AS page, {CHILD_SET_COLUMNS} FROM pages"""


def child_set_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive add and remove events by diffing consecutive published child sets."""
    diffs_df = children.child_set_diffs(table(spark, data_dir, "child_set_log"))
    return diffs_df.select("seq", "child_id", "parent_id", "is_add")


CHILD_SET_DIFFS_SQL = """
WITH versions AS (
  SELECT *, lag(children) OVER (PARTITION BY parent_id ORDER BY seq) AS earlier
  FROM (SELECT DISTINCT * FROM child_set_log)),
listed AS (
  SELECT seq, parent_id, unnest(children) AS child_id, true AS is_later FROM versions
  UNION SELECT seq, parent_id, unnest(earlier), false FROM versions)
SELECT seq, child_id, parent_id, bool_or(is_later) AS is_add FROM listed GROUP BY ALL HAVING count(*) = 1"""
