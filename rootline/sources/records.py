"""Encode and decode UTF-8 keyed records, where the key is a node id and the value is a parent id or JSON object."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rootline.functions.decoding import (
    BOOLEAN,
    STRING,
    STRING_ARRAY,
    is_malformed_utf8,
    parse_json_fields,
    get_typed_field,
    decode_utf8,
)
from rootline.operators.children import concat_pages
from rootline.schemas import NO_SEQ

_MAX_KAFKA_PARTITIONS = 2**16


@dataclass(frozen=True)
class Topic:
    """Definition of a published topic: its name, its key column and the JSON fields of its values."""

    name: str
    key: str
    members: Mapping[str, str]


# The default names of the input topic and the four published topics.
SOURCE_TOPIC_NAME = "source"
MOVES_TOPIC = Topic(
    "child-parent-transition",
    "child_id",
    {"old_parent_id": STRING, "new_parent_id": STRING},
)
DELTAS_TOPIC = Topic(
    "parent-child-transition", "parent_id", {"child_id": STRING, "is_add": BOOLEAN}
)
CHILDREN_TOPIC = Topic("children", "parent_id", {"children": STRING_ARRAY})
LINEAGE_TOPIC = Topic("destination", "id", {"parents": STRING_ARRAY})

PUBLISHED_TOPICS = (MOVES_TOPIC, DELTAS_TOPIC, CHILDREN_TOPIC, LINEAGE_TOPIC)


def stream_kafka_topic(
    spark: SparkSession, bootstrap_servers: str, topic_name: str
) -> DataFrame:
    """Stream a topic's keyed records from the earliest offset. Requires Spark's Kafka connector on the classpath."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic_name,
        "startingOffsets": "earliest",
    }
    return from_kafka(spark.readStream.format("kafka").options(**options).load())


def from_kafka(messages: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the keyed record schema.

    Offsets are only unique within a partition, so ``record_offset`` combines the offset and partition.
    Each key stays in one partition, so per-key ordering is preserved.
    """
    return messages.select(
        (F.col("offset") * _MAX_KAFKA_PARTITIONS + F.col("partition")).alias(
            "record_offset"
        ),
        "topic",
        F.col("key").alias("record_key"),
        F.col("value").alias("record_value"),
        F.col("timestamp").alias("sent_at"),
    )


def to_kafka(records: DataFrame, topic_name: str) -> DataFrame:
    """Convert keyed records to the schema expected by Spark's Kafka sink."""
    key = F.col("record_key").alias("key")
    value = F.col("record_value").alias("value")
    return records.select(F.lit(topic_name).alias("topic"), key, value)


def decode_edges(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Decode source records into an edge log, setting ``is_malformed`` where invalid UTF-8 was replaced."""
    return records.select(
        F.col("record_offset").alias("seq"),
        decode_utf8("record_key").alias("child_id"),
        decode_utf8("record_value").alias("parent_id"),
        "sent_at",
        (is_malformed_utf8("record_key") | is_malformed_utf8("record_value")).alias(
            "is_malformed"
        ),
        *passthrough_cols,
    )


def encode_edges(edge_log: DataFrame) -> DataFrame:
    """Encode an edge log as ``(seq, record_key, record_value)`` with plain-text values. Nulls are preserved."""
    key = F.col("child_id").cast("binary")
    value = F.col("parent_id").cast("binary")
    return edge_log.select("seq", key.alias("record_key"), value.alias("record_value"))


def encode_records(df: DataFrame, topic: Topic, *passthrough_cols: str) -> DataFrame:
    """Encode rows as ``(seq, record_key, record_value)`` with compact JSON values, plus any passthrough columns."""
    key = F.col(topic.key).cast("binary")
    value = F.to_json(F.struct(*topic.members)).cast("binary")
    return df.select(
        "seq", key.alias("record_key"), value.alias("record_value"), *passthrough_cols
    )


def encode_child_sets(pages: DataFrame) -> DataFrame:
    """Encode each parent's pages as one ``(seq, record_key, record_value)`` record with the full child set."""
    child_sets = concat_pages(pages, F.btrim(F.to_json("children"), F.lit("[]")))
    value = (
        F.concat(F.lit('{"children":['), "children", F.lit("]}"))
        .cast("binary")
        .alias("record_value")
    )
    return with_sentinel_seq(child_sets).select(
        "seq", F.col("parent_id").cast("binary").alias("record_key"), value
    )


def with_sentinel_seq(df: DataFrame) -> DataFrame:
    """Set ``seq`` to the ``NO_SEQ`` sentinel, which marks derived rows with no single source record."""
    return df.withColumn("seq", F.lit(NO_SEQ).cast("bigint"))


def decode_records(
    records: DataFrame, topics: Sequence[Topic] = PUBLISHED_TOPICS
) -> DataFrame:
    """Decode and validate ``(topic, record_key, record_value)`` rows, adding ``status``, ``id`` and all JSON fields.

    The status is the first match among ``unknown_topic``, ``null_key``, ``tombstone``, ``malformed``
    and ``ok``. Types are not coerced, so a number is not accepted as a string. The JSON fields are
    populated only for ``ok`` rows.
    """
    field_types = {
        name: json_type for topic in topics for name, json_type in topic.members.items()
    }
    parsed = records.withColumn(
        "_members", parse_json_fields("record_value", field_types)
    )
    fields = (
        get_typed_field(
            "record_value", F.col("_members"), name, field_types[name]
        ).alias(name)
        for name in field_types
    )
    typed = parsed.select(*records.columns, *fields)
    topic_name = F.col("topic")
    schema_checks = [
        reduce(
            and_,
            (F.col(name).isNotNull() for name in topic.members),
            topic_name == topic.name,
        )
        for topic in topics
    ]
    status = (
        F.when(~topic_name.isin([topic.name for topic in topics]), "unknown_topic")
        .when(F.col("record_key").isNull(), "null_key")
        .when(F.col("record_value").isNull(), "tombstone")
        .when(reduce(or_, schema_checks), "ok")
        .otherwise("malformed")
    )
    validated = typed.withColumns({"status": status, "id": decode_utf8("record_key")})
    topics_by_field = {
        name: [topic.name for topic in topics if name in topic.members]
        for name in field_types
    }
    is_ok = F.col("status") == "ok"
    return validated.withColumns(
        {
            name: F.when(is_ok & topic_name.isin(topics_by_field[name]), F.col(name))
            for name in field_types
        }
    )


def select_valid_topic_rows(decoded: DataFrame, topic: Topic) -> DataFrame:
    """Return one topic's valid records with ``seq``, the topic's key column and its value fields."""
    valid_records = decoded.where(
        (F.col("topic") == topic.name) & (F.col("status") == "ok")
    )
    return valid_records.select(
        F.col("record_offset").alias("seq"),
        F.col("id").alias(topic.key),
        *topic.members,
    )
