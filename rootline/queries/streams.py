"""Queries that replay a whole table through a streaming job, with a restart after every batch."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rootline.functions.paths import report_line
from rootline.jobs.maintenance import HISTORY, LINEAGE, MOVES
from rootline.operators.changelog import latest_by_key
from rootline.plans.checkpoints import new_scratch_path
from rootline.plans.ordering import range_index
from rootline.queries import shared_sql as sql
from rootline.queries.dataset import path_columns, table, merge_child_set_pages
from rootline.sinks.store import Store
from rootline.streaming import (
    consumers,
    hierarchy,
    intake,
    partitioned,
    stock,
    text,
    topics,
)
from rootline.streaming.replay import (
    StreamingJob,
    shuffled_batch_number,
    ordered_batch_number,
    get_month_start_seqs,
    replay,
)

N_BATCHES = 3


def stream_lineage(
    spark: SparkSession, data_dir: str, n_batches: int = N_BATCHES
) -> DataFrame:
    """Incrementally maintain moves, children and lineages from raw records and return the lineage table."""
    records = table(spark, data_dir, "source_records")
    store = _replayed(
        records,
        ordered_batch_number(records, "record_offset", n_batches),
        hierarchy.maintain_from_records,
    )
    return store.current(LINEAGE).select("id", *path_columns())


RECORD_LINEAGE_SQL = (
    f"SELECT id, {sql.PATH_COLUMNS} FROM {sql.resolution_subquery(sql.DECODED_RECORDS)}"
)


def stream_lineage_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain lineages in monthly batches and return their history with the month as ``batch_id``."""
    edge_log = table(spark, data_dir, "edge_log")
    month_start_seqs = get_month_start_seqs(edge_log)
    store = _replayed(
        edge_log,
        range_index("seq", list(month_start_seqs.values())),
        hierarchy.maintain_lineage,
    )
    month = F.get(
        F.lit(list(month_start_seqs)).cast("array<bigint>"),
        F.col("batch_id").cast("int"),
    )
    return store.log(HISTORY).select(month.alias("batch_id"), "id", *path_columns())


# Prefix ids with the month so that the log up to each month is resolved as an independent hierarchy.
MONTHLY_LINEAGE_HISTORY_SQL = f"""
WITH batched AS (
  SELECT *, max(strftime(sent_at AT TIME ZONE 'UTC', '%Y%m')) OVER (ORDER BY seq) AS batch FROM edge_log),
tagged AS (
  SELECT seq, tag || child_id AS child_id, if(parent_id IN {sql.RESERVED}, parent_id, tag || parent_id) AS parent_id
  FROM batched JOIN (SELECT DISTINCT batch AS tag FROM batched) ON batch <= tag WHERE child_id NOT IN {sql.RESERVED}),
versions AS (
  SELECT l.id[:6]::BIGINT AS batch_id, l.id[7:] AS id,
         list_transform(l.parents, lambda a: if(a = '__undefined__', a, a[7:])) AS parents
  FROM {sql.resolution_subquery("tagged")} l)
SELECT batch_id, id, {sql.PATH_COLUMNS} FROM versions
QUALIFY parents IS DISTINCT FROM lag(parents) OVER (PARTITION BY id ORDER BY batch_id)"""


def stream_moves(
    spark: SparkSession, data_dir: str, n_batches: int = N_BATCHES
) -> DataFrame:
    """Derive moves from a stream of edge updates and return all emitted moves."""
    edge_log = table(spark, data_dir, "edge_log")
    store = _replayed(
        edge_log,
        ordered_batch_number(edge_log, "seq", n_batches),
        hierarchy.track_moves,
    )
    return store.log(MOVES).drop("batch_id")


def stream_child_sets(
    spark: SparkSession, data_dir: str, n_batches: int = N_BATCHES
) -> DataFrame:
    """Apply a stream of add and remove deltas and return each parent's latest published child set."""
    deltas = table(spark, data_dir, "child_transitions")
    store = _replayed(
        deltas,
        ordered_batch_number(deltas, "seq", n_batches),
        hierarchy.track_child_sets,
    )
    return merge_child_set_pages(store.current(hierarchy.PUBLISHED_SETS))


def stream_edge_lines(
    spark: SparkSession, data_dir: str, n_batches: int = N_BATCHES
) -> DataFrame:
    """Maintain a table of current edges from lines that arrive out of order."""
    lines = table(spark, data_dir, "edge_lines")
    return _replayed(
        lines, shuffled_batch_number("line_no", n_batches), intake.track_line_edges
    ).current(intake.LINE_EDGES)


LINE_EDGES_SQL = f"""
SELECT child_id, if(parent_id = child_id, '__undefined__', parent_id) AS parent_id, line_no, pair_no
FROM {sql.LINE_PAIRS} WHERE child_id NOT IN {sql.RESERVED} QUALIFY seq = max(seq) OVER (PARTITION BY child_id)"""


def stream_missing_parents(
    spark: SparkSession, data_dir: str, n_batches: int = N_BATCHES
) -> DataFrame:
    """Open and close alerts for undeclared parents and return the alert table."""
    edge_log = table(spark, data_dir, "edge_log")
    store = _replayed(
        edge_log,
        ordered_batch_number(edge_log, "seq", n_batches),
        intake.alert_missing_parents,
    )
    return store.current(intake.ALERTS)


MISSING_PARENT_ALERTS_SQL = f"""{sql.WITH_HISTORY}
SELECT * FROM (
  SELECT new_parent_id AS id, min(seq) AS opened_seq, arg_min(child_id, seq) AS first_child_id FROM kept GROUP BY id)
LEFT JOIN (SELECT child_id AS id, min(seq) AS closed_seq FROM kept GROUP BY id) USING (id)
WHERE id NOT IN {sql.RESERVED} AND (closed_seq IS NULL OR opened_seq < closed_seq)"""


def stream_update_rates(
    spark: SparkSession, data_dir: str, n_batches: int = N_BATCHES
) -> DataFrame:
    """Maintain daily counts of total and anomalous updates, correcting them as late rows arrive."""
    edge_log = table(spark, data_dir, "edge_log")
    return _replayed(
        edge_log, shuffled_batch_number("seq", n_batches), intake.count_updates
    ).current(intake.DAILY_COUNTS)


DAILY_UPDATE_COUNTS_SQL = f"""
SELECT (sent_at AT TIME ZONE 'UTC')::DATE AS sent_date, count(*) AS n_updates,
       count(*) FILTER (is_good IS NOT true) AS n_bad_child,
       count(*) FILTER (is_good AND parent_id = child_id) AS n_self_parent,
       count(*) FILTER (is_good AND parent_id = '__undefined__') AS n_detached,
       count(*) FILTER (is_good AND parent_id IS NULL) AS n_null_parent
FROM (SELECT DISTINCT *, child_id NOT IN {sql.RESERVED} AS is_good FROM edge_log) GROUP BY sent_date"""


def stream_lineage_feed(
    spark: SparkSession, data_dir: str, n_batches: int = N_BATCHES
) -> DataFrame:
    """Deliver every published lineage version to a sink exactly once and return the sink's contents."""
    log = table(spark, data_dir, "lineage_log")
    return (
        _replayed(log, shuffled_batch_number("seq", n_batches), consumers.feed_lines)
        .log(consumers.FEED)
        .drop("batch_id")
    )


LINEAGE_FEED_SQL = f"SELECT DISTINCT seq, id, {sql.REPORT_LINE_COLUMN} FROM lineage_log"


def stream_lineage_mirror(
    spark: SparkSession, data_dir: str, n_batches: int = N_BATCHES
) -> DataFrame:
    """Maintain a downstream replica of the lineage table from raw records and return the replica."""
    records = table(spark, data_dir, "topic_records")
    store = _replayed(
        records,
        shuffled_batch_number("record_offset", n_batches),
        consumers.mirror_lineage,
    )
    return consumers.read_mirrored_lineage(store).select(
        "id", "record_offset", *path_columns()
    )


MIRRORED_LINEAGE_SQL = f"""
SELECT id, record_offset, {sql.PATH_COLUMNS} FROM (
  SELECT *, doc ->> '$.parents[*]' AS parents FROM {sql.VALIDATED_RECORDS}
  WHERE topic = 'destination' AND status IN ('ok', 'tombstone')
  QUALIFY record_offset = max(record_offset) OVER (PARTITION BY id))
WHERE status = 'ok'"""


def stream_descendant_counts(
    spark: SparkSession, data_dir: str, n_batches: int = N_BATCHES
) -> DataFrame:
    """Maintain each category's descendant count from the lineage feed."""
    log = table(spark, data_dir, "lineage_log")
    store = _replayed(
        log, shuffled_batch_number("seq", n_batches), consumers.count_descendants
    )
    return store.current(consumers.DESCENDANT_COUNTS)


DESCENDANT_COUNTS_SQL = f"""
SELECT ancestor_id, count(*) AS n_descendants, count(*) FILTER (ancestor_id = parents[-1]) AS n_children
FROM (SELECT parents, unnest(list_distinct(parents)) AS ancestor_id FROM {sql.LATEST_LINEAGE})
WHERE ancestor_id NOT IN {sql.RESERVED} GROUP BY ancestor_id"""


def stream_output_topics(
    spark: SparkSession, data_dir: str, n_batches: int = N_BATCHES
) -> DataFrame:
    """Stream to the four output topics and return all child deltas plus the other topics' latest record per key."""
    records = table(spark, data_dir, "source_records")
    store = _replayed(
        records,
        ordered_batch_number(records, "record_offset", n_batches),
        topics.publish_topics,
    )
    moves, deltas, child_sets, lineage = map(store.log, topics.topic_tables())
    # Sorting is fastest with the high-cardinality column first.
    compacted = latest_by_key(
        moves.union(child_sets).union(lineage), ["record_key", "topic"], "record_offset"
    )
    return deltas.unionByName(compacted).selectExpr(
        "topic",
        "string(record_key) AS record_key",
        "seq",
        "string(record_value) AS record_value",
    )


def stream_lines_to_lineage(
    spark: SparkSession, data_dir: str, n_batches: int = N_BATCHES
) -> DataFrame:
    """Maintain lineages from streamed lines of child-parent pairs and return each node's latest report line."""
    lines = table(spark, data_dir, "edge_lines")
    store = _replayed(
        lines,
        ordered_batch_number(lines, "line_no", n_batches),
        text.maintain_from_lines,
    )
    return store.current(LINEAGE).select(
        "id", report_line("id", "parents").alias("line")
    )


def stream_lineage_partitioned(
    spark: SparkSession, data_dir: str, n_batches: int = N_BATCHES
) -> DataFrame:
    """Maintain lineages from a partitioned source, with odd-numbered partitions lagging by one batch."""
    records = table(spark, data_dir, "partitioned_records")
    batch_number = ordered_batch_number(
        records, "record_offset", n_batches - 1
    ) + F.pmod("partition_id", F.lit(2))
    store = _replayed(records, batch_number, partitioned.maintain_from_partitions)
    return store.current(LINEAGE).select("id", *path_columns())


_RANKED_RECORDS = f"""(
  SELECT dense_rank() OVER (ORDER BY record_offset, partition_id) AS seq, sent_at,
         {sql.decode_utf8_sql("record_key")} AS child_id, {sql.decode_utf8_sql("record_value")} AS parent_id FROM partitioned_records)"""

PARTITIONED_LINEAGE_SQL = f"""
WITH RECURSIVE
edges AS (
  SELECT child_id, parent_id, row_number() OVER (ORDER BY sent_at, child_id) AS since_seq
  FROM {sql.resolution_subquery(_RANKED_RECORDS, "edges")}
  LEFT JOIN (SELECT DISTINCT seq AS since_seq, sent_at FROM {_RANKED_RECORDS}) USING (since_seq)),
named AS {sql.resolution_subquery(_RANKED_RECORDS, "named")},
{sql.LINEAGE_CTES}
SELECT id, {sql.PATH_COLUMNS} FROM lineage"""


def stream_category_stock(
    spark: SparkSession, data_dir: str, n_batches: int = N_BATCHES
) -> DataFrame:
    """Maintain each category's stock totals from ordered edge updates and out-of-order stock updates."""
    edge_log = table(spark, data_dir, "edge_log")
    stock_updates = table(spark, data_dir, "stock_updates")
    stock_input = stock_updates, shuffled_batch_number("update_id", n_batches)
    store = _replayed(
        edge_log,
        ordered_batch_number(edge_log, "seq", n_batches),
        stock.total_category_stock,
        stock_input,
    )
    return store.current(stock.TOTALS)


CATEGORY_STOCK_SQL = f"""{sql.WITH_LINEAGE},
balances AS (
  SELECT node_id AS id, count(*) AS n, coalesce(sum(quantity), 0) AS balance
  FROM (SELECT DISTINCT * FROM stock_updates) WHERE node_id NOT IN {sql.RESERVED} GROUP BY node_id)
SELECT coalesce(ancestor_id, id) AS id, sum(n)::BIGINT AS n_updates, sum(balance)::BIGINT AS on_hand,
       count(*) FILTER (balance > 0) AS n_in_stock
FROM balances LEFT JOIN closure USING (id) GROUP BY 1"""


def _replayed(
    log: DataFrame,
    batch_number: Column,
    job: StreamingJob,
    *extra_inputs: tuple[DataFrame, Column],
) -> Store:
    output_path = new_scratch_path(log.sparkSession, job.__name__)
    replay([(log, batch_number), *extra_inputs], job, output_path)
    return Store(log.sparkSession, output_path)
