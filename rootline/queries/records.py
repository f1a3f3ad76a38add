"""Queries that read and write raw keyed records."""

from dataclasses import astuple
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rootline.functions.paths import array_length, path_text
from rootline.jobs.published import export_records, import_records
from rootline.jobs.resolve import OutputNames, backfill_topics
from rootline.plans.checkpoints import new_scratch_path
from rootline.queries import shared_sql as sql
from rootline.queries.dataset import table, table_path
from rootline.sources.records import PUBLISHED_TOPICS, SOURCE_TOPIC_NAME, decode_edges


def edge_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each distinct source record into an edge update, flagging malformed UTF-8."""
    return (
        decode_edges(table(spark, data_dir, "source_records"))
        .drop("sent_at")
        .distinct()
    )


EDGE_LOG_SCAN_SQL = f"""
SELECT DISTINCT seq, child_id, parent_id,
       coalesce(encode(child_id) <> record_key OR encode(parent_id) <> record_value, false) AS is_malformed
FROM {sql.DECODED_RECORDS} JOIN source_records ON seq = record_offset"""


def keyed_records_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five typed logs as keyed records and return them with string keys and values."""
    log_names = (
        "edge_log",
        "parent_transitions",
        "child_transitions",
        "child_set_log",
        "lineage_log",
    )
    release = export_records(
        spark,
        *(table_path(data_dir, name) for name in log_names),
        new_scratch_path(spark, "topics"),
    )
    return release.read_all(
        [SOURCE_TOPIC_NAME, *astuple(OutputNames())], "topic"
    ).select("topic", "seq", *_key_value_as_strings())


KEYED_RECORDS_WRITE_SQL = """
SELECT 'source' AS topic, seq, child_id AS record_key, parent_id AS record_value FROM edge_log
UNION SELECT 'child-parent-transition', seq, child_id, json_object(
    'old_parent_id', coalesce(old_parent_id, '__undefined__'),
    'new_parent_id', coalesce(new_parent_id, '__root__'))::VARCHAR FROM parent_transitions
UNION SELECT 'parent-child-transition', seq, parent_id, json_object('child_id', child_id, 'is_add', is_add)::VARCHAR
  FROM child_transitions
UNION SELECT 'children', seq, parent_id, json_object('children', list_sort(list_distinct(children)))::VARCHAR
  FROM child_set_log
UNION SELECT 'destination', seq, id, json_object('parents', parents)::VARCHAR FROM lineage_log"""


def keyed_records_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse published records into typed tables, quarantine invalid ones and return all records with their status."""
    release = import_records(
        spark, table_path(data_dir, "topic_records"), new_scratch_path(spark, "typed")
    )
    tables = [release.read("quarantine")]
    for topic in PUBLISHED_TOPICS:
        typed_records = release.read(topic.name).withColumnsRenamed(
            {"seq": "record_offset", topic.key: "id"}
        )
        tables.append(
            typed_records.withColumns(
                {"topic": F.lit(topic.name), "status": F.lit("ok")}
            )
        )
    records = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )
    ids = F.coalesce("children", "parents")
    scalar_columns = (
        "topic",
        "record_offset",
        "status",
        "id",
        "old_parent_id",
        "new_parent_id",
        "child_id",
        "is_add",
    )
    return records.select(
        *scalar_columns, path_text(ids).alias("ids"), array_length(ids).alias("n_ids")
    )


KEYED_RECORDS_READ_SQL = f"""
WITH typed AS (
  SELECT *, if(status = 'ok', topic, NULL) AS kind,
         CASE kind WHEN 'children' THEN doc ->> '$.children[*]' WHEN 'destination' THEN doc ->> '$.parents[*]' END
           AS members
  FROM {sql.VALIDATED_RECORDS})
SELECT topic, record_offset, status, id,
       if(kind = 'child-parent-transition', doc ->> 'old_parent_id', NULL) AS old_parent_id,
       if(kind = 'child-parent-transition', doc ->> 'new_parent_id', NULL) AS new_parent_id,
       if(kind = 'parent-child-transition', doc ->> 'child_id', NULL) AS child_id,
       if(kind = 'parent-child-transition', (doc ->> 'is_add') = 'true', NULL) AS is_add,
       {sql.join_list_sql("members")} AS ids, len(members) AS n_ids
FROM typed"""


def backfill_output_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the four output topics from the source records and return them with string keys and values."""
    release = backfill_topics(
        spark,
        table_path(data_dir, "source_records"),
        new_scratch_path(spark, "backfill"),
    )
    key, value = _key_value_as_strings()
    return release.read_all(astuple(OutputNames()), "topic").select(
        "topic", key, "seq", value
    )


BACKFILL_OUTPUT_TOPICS_SQL = f"""
WITH RECURSIVE {sql.history_ctes(sql.DECODED_RECORDS)}, {sql.LINEAGE_CTES}
SELECT 'child-parent-transition' AS topic, child_id AS record_key, seq,
       json_object('old_parent_id', old_parent_id, 'new_parent_id', new_parent_id)::VARCHAR AS record_value
  FROM moves WHERE seq IN (SELECT since_seq FROM edges)
UNION ALL SELECT 'parent-child-transition', parent_id, seq, json_object('child_id', child_id, 'is_add', is_add)::VARCHAR
  FROM {sql.MOVE_DELTAS}
UNION ALL SELECT 'children', parent_id, -1, json_object('children', members)::VARCHAR
  FROM {sql.child_sets_subquery(sql.MOVE_DELTAS)}
UNION ALL SELECT 'destination', id, -1, json_object('parents', parents)::VARCHAR FROM lineage"""


def _key_value_as_strings() -> list[Column]:
    return [F.col(name).cast("string") for name in ("record_key", "record_value")]
