"""Command-line interface: one subcommand per job, with options generated from the job's signature."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from rootline import schemas
from rootline.jobs import edges, exports, maintenance, published, resolve, rollback
from rootline.learning import reverts
from rootline.operators.changelog import NullParent
from rootline.session import build_session
from rootline.sources.lines import stream_text_lines
from rootline.sources.logs import stream_log
from rootline.sources.records import stream_kafka_topic
from rootline.streaming import (
    consumers,
    hierarchy,
    intake,
    partitioned,
    stock,
    text,
    topics,
)

BATCH_JOBS = {
    "resolve": resolve.resolve_edge_log,
    "resolve-records": resolve.resolve_records,
    "resolve-lines": resolve.report_from_lines,
    "backfill": resolve.backfill_topics,
    "recover": resolve.recover_from_moves,
    "apply": maintenance.apply_edge_log,
    "precheck": maintenance.precheck_edge_log,
    "rollback": rollback.roll_back,
    "load-lines": edges.load_lines,
    "screen-lines": edges.screen_lines,
    "screen-edges": edges.screen_edges,
    "route-self-parents": edges.route_self_parents,
    "compact": edges.compact_edge_log,
    "edge-table": edges.build_edge_table,
    "child-sets": published.build_child_sets,
    "dump": published.dump_snapshot,
    "dump-all": published.dump_history,
    "dump-store": published.dump_store,
    "audit": published.audit_lineage,
    "repair": published.repair_lineage,
    "propagate": published.propagate_once,
    "export-records": published.export_records,
    "import-records": published.import_records,
    "export-closure": exports.export_closure,
    "export-levels": exports.export_levels,
    "export-subtree": exports.export_subtree,
    "export-intervals": exports.export_intervals,
    "export-report": exports.export_report,
    "suggest-parents": exports.export_suggestions,
    "train-reverts": reverts.train_revert_model,
    "score-moves": reverts.score_moves,
}

# Streaming jobs and their input schemas. Files delivered together have no guaranteed order, so jobs
# that must process batches in log order always read all available files in each micro-batch.
ORDERED_JOBS = {
    "stream": (hierarchy.maintain_from_records, schemas.SOURCE_RECORDS),
    "stream-edge-log": (hierarchy.maintain_lineage, schemas.EDGE_LOG),
    "stream-moves": (hierarchy.track_moves, schemas.EDGE_LOG),
    "stream-alerts": (intake.alert_missing_parents, schemas.EDGE_LOG),
    "stream-topics": (topics.publish_topics, schemas.SOURCE_RECORDS),
    "stream-text": (text.maintain_from_lines, schemas.EDGE_LINES),
    "stream-stock": (stock.total_category_stock, schemas.EDGE_LOG),
}
STREAMING_JOBS = {
    **ORDERED_JOBS,
    "stream-partitions": (
        partitioned.maintain_from_partitions,
        schemas.PARTITIONED_RECORDS,
    ),
    "stream-child-sets": (hierarchy.track_child_sets, schemas.CHILD_DELTAS),
    "stream-lines": (intake.track_line_edges, schemas.EDGE_LINES),
    "stream-rates": (intake.count_updates, schemas.EDGE_LOG),
    "stream-feed": (consumers.feed_lines, schemas.LINEAGE_LOG),
    "stream-mirror": (consumers.mirror_lineage, schemas.TOPIC_RECORDS),
    "stream-descendants": (consumers.count_descendants, schemas.LINEAGE_LOG),
}


def moment(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def output_names(text: str) -> resolve.OutputNames:
    """Parse four comma-separated output topic names."""
    moves, deltas, children, lineage = text.split(",")
    return resolve.OutputNames(moves, deltas, children, lineage)


_OPTIONS_BY_TYPE = {
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    datetime: {"type": moment, "metavar": "DATE"},
    NullParent: {"choices": get_args(NullParent)},
    published.DumpMode: {"choices": get_args(published.DumpMode)},
    resolve.OutputNames
    | None: {"type": output_names, "metavar": "MOVES,DELTAS,CHILDREN,LINEAGE"},
}

_HELP = {
    "source": "the input file or folder",
    "output": "the folder that receives the numbered runs or batches",
    "checkpoint_dir": "where the stream notes its progress; give the same folder to resume",
    "interval": "keep running with a batch this often, such as '5 minutes'",
    "null_parent": "whether a null parent means the top level or the update is skipped",
    "page_size": "the most children in one list",
    "stored": "the output of earlier apply or stream commands",
    "trained": "the output of train-reverts",
    "cut_at": "moves from this UTC date or time on are scored",
    "back_to": "the UTC date or time from which the log is undone",
    "stock_updates": "the folder to watch for stock updates",
    "plain_text": "read text files instead of numbered lines",
    "with_closure": "also keep the ancestor and descendant table; needed from the first run on",
}


def add_command(
    add_parser: Callable[..., argparse.ArgumentParser],
    name: str,
    job: Callable,
    param_help: Mapping[str, str],
) -> argparse.ArgumentParser:
    """Add a subcommand with one option per job parameter. ``param_help`` maps parameter names to help text."""
    description = inspect.getdoc(job)
    subparser = add_parser(
        name, help=description.splitlines()[0], description=description
    )
    # A job's first parameter is the session or the input stream, which is not a CLI option.
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        default_kwargs = (
            {"required": True}
            if parameter.default is parameter.empty
            else {"default": parameter.default}
        )
        flag = f"--{parameter.name.replace('_', '-')}"
        type_kwargs = _OPTIONS_BY_TYPE.get(parameter.annotation, {})
        subparser.add_argument(
            flag, help=param_help.get(parameter.name), **default_kwargs, **type_kwargs
        )
    return subparser


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all batch and streaming subcommands."""
    parser = argparse.ArgumentParser(
        prog="rootline", description="Resolve and maintain hierarchies on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, job in BATCH_JOBS.items():
        add_command(subparsers.add_parser, name, job, _HELP)
    for name, (job, schema) in STREAMING_JOBS.items():
        subparser = add_command(subparsers.add_parser, name, job, _HELP)
        subparser.add_argument("--source", required=True, help="the folder to watch")
        if name not in ORDERED_JOBS:
            subparser.add_argument(
                "--files-per-batch",
                type=int,
                help="take at most this many files at a time",
            )
        if job is text.maintain_from_lines:
            subparser.add_argument(
                "--plain-text", action="store_true", help=_HELP["plain_text"]
            )
        if schema == schemas.TOPIC_RECORDS:
            subparser.add_argument(
                "--topic",
                metavar="NAME",
                help="read this topic of the output of stream-topics",
            )
        if schema in (schemas.SOURCE_RECORDS, schemas.TOPIC_RECORDS):
            subparser.add_argument(
                "--kafka",
                metavar="SERVERS",
                help="read the source as a topic of these brokers",
            )
        if schema == schemas.LINEAGE_LOG:
            subparser.add_argument(
                "--follow",
                action="store_true",
                help="read the source as a stored hierarchy",
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected job to completion, creating a SparkSession if none is provided."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    spark = spark or build_session(f"rootline {command}")
    if command in BATCH_JOBS:
        BATCH_JOBS[command](spark, **options)
    else:
        job, schema = STREAMING_JOBS[command]
        stream = _open_input_stream(spark, schema, options)
        if "stock_updates" in options:
            options["stock_updates"] = stream_log(
                spark, options["stock_updates"], schemas.STOCK_UPDATES
            )
        job(stream, **options).awaitTermination()


def _open_input_stream(spark: SparkSession, schema: str, options: dict) -> DataFrame:
    """Open the input stream, popping its source options from ``options``."""
    source = options.pop("source")
    files_per_batch = options.pop("files_per_batch", None)
    bootstrap_servers = options.pop("kafka", None)
    follow = options.pop("follow", False)
    topic = options.pop("topic", None)
    plain_text = options.pop("plain_text", False)
    if plain_text:
        return stream_text_lines(spark, source)
    if topic:
        return topics.stream_published_topic(spark, source, topic, files_per_batch)
    if bootstrap_servers:
        return stream_kafka_topic(spark, bootstrap_servers, source)
    if follow:
        return hierarchy.stream_lineage_changes(spark, source, files_per_batch)
    return stream_log(spark, source, schema, files_per_batch)
