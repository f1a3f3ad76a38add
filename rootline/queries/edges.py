"""Queries that clean the edge log and reduce it to moves and current edges."""

from pyspark.sql import DataFrame, SparkSession

from rootline.functions.ids import is_reserved
from rootline.jobs import edges as jobs
from rootline.operators.changelog import MOVE_COLUMNS, is_move, normalize
from rootline.plans.checkpoints import new_scratch_path
from rootline.queries.dataset import load_edge_history, table, table_path
from rootline.queries.shared_sql import RESERVED, WITH_HISTORY, WITH_LINEAGE


def latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the edge log to the latest update for each child, without normalizing it."""
    release = jobs.compact_edge_log(
        spark, table_path(data_dir, "edge_log"), new_scratch_path(spark, "compacted")
    )
    return release.read("compacted").select("child_id", "parent_id", "seq")


LATEST_BY_KEY_SQL = """
SELECT DISTINCT child_id, parent_id, seq FROM edge_log WHERE child_id IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY child_id)"""


def split_self_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each update to the ``self`` or the ``other`` output, and return both."""
    release = jobs.route_self_parents(
        spark, table_path(data_dir, "edge_log"), new_scratch_path(spark, "sides")
    )
    return release.read_all(["self", "other"], "side").select(
        "seq", "child_id", "parent_id", "side"
    )


SPLIT_SELF_PARENT_SQL = """
SELECT DISTINCT seq, child_id, parent_id, if(child_id IS NOT DISTINCT FROM parent_id, 'self', 'other') AS side
FROM edge_log"""


def reserved_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the updates that reference a reserved id, which is valid for a parent but not for a child."""
    flags = {
        f"{role}_is_reserved": is_reserved(f"{role}_id").eqNullSafe(True)
        for role in ("child", "parent")
    }
    flagged_df = table(spark, data_dir, "edge_log").drop("sent_at").withColumns(flags)
    return flagged_df.where("child_is_reserved OR parent_is_reserved").distinct()


RESERVED_IDS_SQL = f"""
SELECT DISTINCT seq, child_id, parent_id, coalesce(child_id IN {RESERVED}, false) AS child_is_reserved,
       coalesce(parent_id IN {RESERVED}, false) AS parent_is_reserved
FROM edge_log WHERE child_id IN {RESERVED} OR parent_id IN {RESERVED}"""


def normalize_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop updates with an invalid child id, and replace null parents and self-parents with reserved ids."""
    updates_df = (
        normalize(table(spark, data_dir, "edge_log"))
        .select("seq", "child_id", "parent_id")
        .distinct()
    )
    return updates_df.withColumn("parent_is_reserved", is_reserved("parent_id"))


NORMALIZE_PARENTS_SQL = f"""{WITH_HISTORY}
SELECT seq, child_id, new_parent_id AS parent_id, new_parent_id IN {RESERVED} AS parent_is_reserved FROM kept"""


def prior_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each update with the child's previous parent."""
    return (
        load_edge_history(spark, data_dir)
        .transitions()
        .select(*MOVE_COLUMNS, (~is_move()).alias("is_redundant"))
    )


PRIOR_PARENT_SQL = f"""{WITH_HISTORY}
SELECT seq, child_id, old_parent_id, new_parent_id, old_parent_id = new_parent_id AS is_redundant FROM steps"""


def effective_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the updates that change a node's parent."""
    return load_edge_history(spark, data_dir).moves().select(*MOVE_COLUMNS)


EFFECTIVE_MOVES_SQL = (
    f"{WITH_HISTORY} SELECT seq, child_id, old_parent_id, new_parent_id FROM moves"
)


def current_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of each node's current parent, with its effective-from and last-seen sequence numbers."""
    release = jobs.build_edge_table(
        spark, table_path(data_dir, "edge_log"), new_scratch_path(spark, "edges")
    )
    return release.read("edges").select(
        "child_id", "parent_id", "since_seq", "last_seq"
    )


CURRENT_EDGES_SQL = (
    f"{WITH_HISTORY} SELECT child_id, parent_id, since_seq, last_seq FROM edges"
)


def parent_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 edge history: one row per sequence interval in which a node's parent was unchanged."""
    versions_df = load_edge_history(spark, data_dir).parent_versions()
    return versions_df.select(
        "child_id", "version", "parent_id", "from_seq", "to_seq", "n_rows"
    )


PARENT_VALIDITY_INTERVALS_SQL = f"""{WITH_HISTORY}
SELECT child_id, row_number() OVER by_child AS version, new_parent_id AS parent_id, seq AS from_seq,
       lead(seq) OVER by_child AS to_seq, coalesce(lead(row_no) OVER by_child, n + 1) - row_no AS n_rows
FROM steps JOIN (SELECT child_id, count(*) AS n FROM kept GROUP BY ALL) USING (child_id)
WHERE row_no = 1 OR old_parent_id <> new_parent_id WINDOW by_child AS (PARTITION BY child_id ORDER BY seq)"""


def rejected_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the updates that cannot be applied, each with its rejection reason."""
    release = jobs.screen_edges(
        spark, table_path(data_dir, "edge_log"), new_scratch_path(spark, "rejected")
    )
    return release.read("quarantine")


REJECTED_EDGES_SQL = f"""{WITH_LINEAGE}
SELECT DISTINCT seq, child_id, parent_id, CASE
    WHEN child_id IS NULL THEN 'null_child'
    WHEN child_id IN {RESERVED} THEN 'reserved_child'
    WHEN child_id = parent_id THEN 'self_parent'
    WHEN seq IN (SELECT since_seq FROM edges JOIN cycles ON edges.child_id = cut_id) THEN 'cycle' END AS reason
FROM edge_log WHERE reason IS NOT NULL"""
