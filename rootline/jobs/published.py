"""Jobs that process the published logs of moves, child deltas, child sets and lineages."""

from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rootline import schemas
from rootline.functions.ids import is_valid_node_id
from rootline.functions.paths import report_line
from rootline.jobs.maintenance import LINEAGE
from rootline.operators import propagation
from rootline.operators.audit import find_lineage_faults
from rootline.operators.children import (
    PAGE_SIZE,
    paginate_child_sets,
    memberships,
    with_default_parents,
)
from rootline.operators.recovery import compute_lineage_corrections
from rootline.operators.versions import VersionedRows
from rootline.plans import settings
from rootline.plans.checkpoints import SizedDataFrame, checkpoint
from rootline.plans.joins import lookup_join
from rootline.plans.ordering import with_global_running_total
from rootline.sinks.folders import Output
from rootline.sinks.releases import Release, publish
from rootline.sinks.store import Store
from rootline.sources import records
from rootline.sources.logs import read_log

DumpMode = Literal["latest", "all"]

# Spark zero-pads part numbers to five digits, so beyond this limit filenames no longer sort in partition order.
_MAX_ORDERED_FILES = 100_000


def dump_snapshot(spark: SparkSession, source: str, output: str) -> Release:
    """Write each node's latest published lineage to a `snapshot` table and a text `report`."""
    snapshot = _read_stored_lineage(spark, source).df
    report = snapshot.select(report_line("id", "parents"))
    return publish(spark, output, {"snapshot": snapshot, "report": report.write.text})


def dump_history(spark: SparkSession, source: str, output: str) -> Release:
    """Write every published lineage version to numbered `lines` and a text `report` in log order.

    The report is globally sorted when its part files are read in filename order.
    """
    log = read_log(spark, source, schemas.LINEAGE_LOG)
    lines = checkpoint(
        log.select("seq", "id", report_line("id", "parents").alias("line")).distinct()
    ).df
    numbered_lines = with_global_running_total(lines, "seq", "line_no", F.lit(1))
    return publish(
        spark,
        output,
        {"lines": numbered_lines, "report": _sorted_text_writer(lines, "seq")},
    )


def dump_store(
    spark: SparkSession, stored: str, output: str, mode: DumpMode = "latest"
) -> Release:
    """Write a stored hierarchy's latest lineages, or all their versions, to `lines` and a text `report`.

    Only committed batches are read. The report is sorted by batch when its part files are read in filename order.
    """
    store = Store(spark, stored)
    if not store.next_batch_id():
        raise FileNotFoundError(f"No stored hierarchy under {stored}")
    if mode not in get_args(DumpMode):
        raise ValueError(f"mode must be one of {get_args(DumpMode)}, not {mode!r}")
    versions = store.log(LINEAGE) if mode == "all" else store.versions(LINEAGE).rows
    lines = versions.select(
        "batch_id", "id", report_line("id", "parents").alias("line")
    )
    lines = (
        checkpoint(lines).df
        if mode == "all"
        else VersionedRows(lines, LINEAGE.keys).latest_in_place()
    )
    return publish(
        spark,
        output,
        {"lines": lines, "report": _sorted_text_writer(lines, "batch_id", "id")},
    )


def audit_lineage(spark: SparkSession, source: str, output: str) -> Release:
    """Write the cyclic, malformed, dangling and stale paths of a lineage log to `findings`."""
    return publish(
        spark,
        output,
        {"findings": find_lineage_faults(_read_stored_lineage(spark, source))},
    )


def repair_lineage(spark: SparkSession, source: str, output: str) -> Release:
    """Repair a lineage log: write the `corrections` and a `snapshot` with them upserted.

    The snapshot is itself a lineage log. Existing rows keep their ``seq``, and inserted rows get -1.
    """
    stored = _read_stored_lineage(spark, source).df.where(is_valid_node_id("id"))
    corrections = checkpoint(compute_lineage_corrections(stored))
    corrected = lookup_join(
        stored, corrections.select("id", F.col("parents").alias("corrected")), ["id"]
    )
    updated = corrected.select(
        "seq", "id", F.coalesce("corrected", "parents").alias("parents")
    )
    inserted = corrections.df.where(F.col("old_parents").isNull()).select(
        "id", "parents"
    )
    snapshot = updated.unionByName(inserted.withColumn("seq", F.lit(schemas.NO_SEQ)))
    return publish(spark, output, {"corrections": corrections.df, "snapshot": snapshot})


def propagate_once(
    spark: SparkSession, child_sets: str, lineage: str, output: str
) -> Release:
    """Propagate lineages down one level, writing child lineages to `candidates` and cyclic parents to `refused`."""
    latest_child_sets = propagation.get_latest_child_sets(
        read_log(spark, child_sets, schemas.CHILD_SET_LOG)
    )
    stored = propagation.get_latest_lineage(
        read_log(spark, lineage, schemas.LINEAGE_LOG)
    )
    joined = propagation.materialize_children_with_lineage(latest_child_sets, stored)
    tables = {
        "candidates": propagation.propagate_to_children(joined),
        "refused": propagation.get_cyclic_parents(joined),
    }
    return publish(spark, output, tables)


def build_child_sets(
    spark: SparkSession, source: str, output: str, page_size: int = PAGE_SIZE
) -> Release:
    """Aggregate child deltas into `child_sets`: a sorted list per parent, paginated if it exceeds the page size."""
    membership_pairs = checkpoint(
        memberships(read_log(spark, source, schemas.CHILD_DELTAS))
    )
    return publish(
        spark, output, {"child_sets": paginate_child_sets(membership_pairs, page_size)}
    )


def export_records(
    spark: SparkSession,
    edge_log: str,
    moves: str,
    deltas: str,
    child_sets: str,
    lineage: str,
    output: str,
) -> Release:
    """Serialize the five typed logs as keyed records, with one directory per topic and one record per offset."""
    child_set_log = read_log(spark, child_sets, schemas.CHILD_SET_LOG)
    topic_dfs = (
        with_default_parents(read_log(spark, moves, schemas.MOVES)),
        read_log(spark, deltas, schemas.CHILD_DELTAS),
        child_set_log.withColumn(
            "children", F.sort_array(F.array_distinct("children"))
        ),
        read_log(spark, lineage, schemas.LINEAGE_LOG),
    )
    encoded = {
        records.SOURCE_TOPIC_NAME: records.encode_edges(
            read_log(spark, edge_log, schemas.EDGE_LOG)
        )
    }
    for topic, df in zip(records.PUBLISHED_TOPICS, topic_dfs, strict=True):
        encoded[topic.name] = records.encode_records(df, topic)
    return publish(spark, output, {name: df.distinct() for name, df in encoded.items()})


def import_records(spark: SparkSession, source: str, output: str) -> Release:
    """Decode and validate published keyed records, writing one typed table per topic.

    All other records, including tombstones, are written to `quarantine` with their raw bytes and status.
    """
    decoded = checkpoint(
        records.decode_records(
            read_log(spark, source, schemas.TOPIC_RECORDS).distinct()
        )
    ).df
    tables = {
        topic.name: records.select_valid_topic_rows(decoded, topic)
        for topic in records.PUBLISHED_TOPICS
    }
    rejected = decoded.where("status != 'ok'")
    quarantine = rejected.select(
        "topic", "record_offset", "status", "id", "record_key", "record_value"
    )
    return publish(spark, output, {**tables, "quarantine": quarantine})


def _sorted_text_writer(lines: DataFrame, *order: str) -> Output:
    n_files = min(settings.shuffle_partitions(lines.sparkSession), _MAX_ORDERED_FILES)
    return (
        lines.repartitionByRange(n_files, *order)
        .sortWithinPartitions(*order)
        .select("line")
        .write.text
    )


def _read_stored_lineage(spark: SparkSession, source: str) -> SizedDataFrame:
    return checkpoint(
        propagation.get_latest_lineage(read_log(spark, source, schemas.LINEAGE_LOG))
    )
