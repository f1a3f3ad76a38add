"""Tests that streaming output is unaffected by redelivered records, replayed batches and checkpoint loss."""

from pathlib import Path

import pytest

from rootline import Store, cli, schemas
from rootline.jobs import edges, maintenance
from rootline.queries.dataset import TABLE_SCHEMAS
from rootline.sources.logs import stream_log
from rootline.streaming import consumers, hierarchy, intake, partitioned, text, topics
from tests.brute_force import (
    EDGE_COLUMNS,
    collect_lineage_dict,
    parse_edges,
    parse_lineages,
)
from tests.comparison import rows_of, read_release_outputs
from tests.conftest import LARGE_DATA_SETTINGS, session_settings
from tests.messy_tables import make_tables, write_rows

JOBS = [
    (
        hierarchy.maintain_from_records,
        "source_records",
        [
            maintenance.LINEAGE,
            maintenance.EDGES,
            maintenance.MOVES,
            maintenance.CHILD_DELTAS,
            maintenance.CHILDREN,
        ],
    ),
    (hierarchy.track_moves, "edge_log", [maintenance.MOVES, hierarchy.LAST_PARENTS]),
    (
        hierarchy.track_child_sets,
        "child_transitions",
        [hierarchy.MEMBERSHIPS, hierarchy.PUBLISHED_SETS],
    ),
    (
        intake.track_line_edges,
        "edge_lines",
        [intake.LINE_EDGES, intake.REJECTED_PAIRS, edges.REJECTED_LINES],
    ),
    (intake.alert_missing_parents, "edge_log", [intake.ALERTS]),
    (intake.count_updates, "edge_log", [intake.DAILY_COUNTS, intake.COUNTED_SEQS]),
    (consumers.feed_lines, "lineage_log", [consumers.FEED]),
    (
        consumers.mirror_lineage,
        "topic_records",
        [consumers.MIRROR, consumers.QUARANTINED_RECORDS],
    ),
    (
        consumers.count_descendants,
        "lineage_log",
        [consumers.DESCENDANT_COUNTS, consumers.COUNTED_LINEAGE],
    ),
    (
        partitioned.maintain_from_partitions,
        "partitioned_records",
        [maintenance.LINEAGE, maintenance.EDGES, partitioned.REJECTED_RECORDS],
    ),
]


class StreamingJobHarness:
    """Run a streaming job with its own input, output and checkpoint directories."""

    def __init__(self, spark, base_dir: Path, job, schema: str):
        self.spark = spark
        self.folder = base_dir
        self.job = job
        self.schema = schema
        self.output = str(base_dir / "output")
        self.store = Store(spark, self.output)
        self.n_files = 0

    def drop(self, rows: list[tuple]) -> None:
        self.n_files += 1
        write_rows(self.folder / "drop" / f"{self.n_files}.parquet", rows, self.schema)

    def start(self, checkpoint: str = "checkpoint", **options):
        stream = stream_log(self.spark, str(self.folder / "drop"), self.schema)
        return self.job(stream, self.output, str(self.folder / checkpoint), **options)

    def deliver(self, rows: list[tuple], **options) -> None:
        self.drop(rows)
        self.start(**options).awaitTermination()

    def contents(self, table) -> list[tuple]:
        return rows_of(
            self.store.current(table)
            if table.keys
            else self.store.log(table).drop("batch_id")
        )


@pytest.mark.parametrize(
    ("job", "source", "tables"), JOBS, ids=[job.__name__ for job, _, _ in JOBS]
)
def test_crash_checkpoint_loss_and_large_data_plans_preserve_output(
    spark, tmp_path, monkeypatch, job, source, tables
):
    rows = sorted(make_tables(seed=2)[source], key=lambda row: row[0])
    baseline, interrupted = (
        StreamingJobHarness(spark, tmp_path / name, job, TABLE_SCHEMAS[source])
        for name in ("smooth", "rough")
    )
    baseline.deliver(rows)

    original_commit = Store.commit

    def commit_and_crash(*args):
        original_commit(*args)
        raise OSError("a made-up crash")

    first_split = len(rows) // 2
    second_split = len(rows) * 4 // 5
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(Store, "commit", commit_and_crash)
        interrupted.deliver(rows[:first_split])
    interrupted.deliver(rows[first_split:second_split] + rows[:first_split:2])
    with session_settings(spark, LARGE_DATA_SETTINGS):
        interrupted.deliver(rows[second_split:], checkpoint="another")

    assert interrupted.store.batch_ids() == [0, 1, 2]
    for table in tables:
        assert interrupted.contents(table) == baseline.contents(table) != []


def test_checkpoint_loss_causes_no_data_loss_or_duplicates(spark, tmp_path):
    rows = parse_edges("A R, B A, B R")
    harness = StreamingJobHarness(spark, tmp_path, hierarchy.track_moves, EDGE_COLUMNS)
    harness.deliver(rows[:2])
    harness.deliver(rows[2:], checkpoint="another")
    assert [move[0] for move in harness.contents(maintenance.MOVES)] == [1, 2, 3]


def test_publishes_only_affected_sets_and_deletes_stale_pages(spark, tmp_path):
    additions = [
        (1, "p", "a", True),
        (2, "p", "b", True),
        (3, "p", "c", True),
        (4, "q", "a", True),
    ]
    harness = StreamingJobHarness(
        spark, tmp_path, hierarchy.track_child_sets, schemas.CHILD_DELTAS
    )
    harness.deliver(additions, page_size=2)
    harness.deliver([(5, "p", "a", False), additions[0], additions[3]], page_size=2)
    assert rows_of(harness.store.last_changes(hierarchy.PUBLISHED_SETS)) == [
        ("p", 0, ["b", "c"], 1),
        ("p", 1, None, 1),
    ]
    assert harness.contents(hierarchy.PUBLISHED_SETS) == [
        ("p", 0, ["b", "c"]),
        ("q", 0, ["a"]),
    ]


def test_lineage_stream_updates_downstream_descendant_counts(spark, tmp_path):
    rows = parse_edges("A R, D R, B A, C B, B D")
    harness = StreamingJobHarness(
        spark, tmp_path, hierarchy.maintain_lineage, EDGE_COLUMNS
    )
    counts_path = str(tmp_path / "counts")

    def run_downstream_count() -> list[tuple]:
        changes = hierarchy.stream_lineage_changes(spark, harness.output)
        consumers.count_descendants(
            changes, counts_path, str(tmp_path / "counting")
        ).awaitTermination()
        return rows_of(Store(spark, counts_path).current(consumers.DESCENDANT_COUNTS))

    harness.deliver(rows[:4])
    assert run_downstream_count() == [("A", 2, 1), ("B", 1, 1)]

    harness.drop(rows[4:])
    query = harness.start(interval="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_lineage_dict(
        harness.store.current(maintenance.LINEAGE)
    ) == parse_lineages("A= D= B=D C=D,B")
    assert run_downstream_count() == [("B", 1, 1), ("D", 2, 1)]


def test_mirror_replicates_published_lineages(spark, tmp_path):
    rows = [
        (seq, child.encode(), parent.encode(), None)
        for seq, child, parent in parse_edges("B A, C B, A R, B R")
    ]
    harness = StreamingJobHarness(
        spark, tmp_path, topics.publish_topics, schemas.SOURCE_RECORDS
    )
    harness.deliver(rows[:2])
    harness.deliver(rows[2:], checkpoint="another")
    _, deltas, child_sets, _ = (
        harness.store.log(table).orderBy("record_offset").collect()
        for table in topics.topic_tables()
    )
    assert [row["seq"] for row in deltas] == [1, 1, 2, 2, 3, 3, 4, 4]
    assert [row["batch_id"] for row in child_sets] == [0, 0, 0, 1, 1, 1]
    assert len({row["record_offset"] for row in child_sets}) == len(child_sets)

    path_args = [
        f"--source={harness.output}",
        f"--output={tmp_path}/mirror",
        f"--checkpoint-dir={tmp_path}/mirroring",
    ]
    cli.main(["stream-mirror", "--topic=destination", *path_args], spark)
    assert collect_lineage_dict(
        consumers.read_mirrored_lineage(Store(spark, f"{tmp_path}/mirror"))
    ) == parse_lineages("A= B= C=B")


def test_ingests_plain_text_exactly_once_and_reports_changes_as_text(spark, tmp_path):
    (tmp_path / "drop").mkdir()
    for name, lines in (("z", "b a\nodd\nb c\n"), ("a", "b é\n")):
        (tmp_path / "drop" / f"{name}.txt").write_text(lines, encoding="utf-8")
        path_args = [
            f"--source={tmp_path}/drop",
            f"--output={tmp_path}/out",
            f"--checkpoint-dir={tmp_path}/{name}",
        ]
        cli.main(["stream-text", "--plain-text", *path_args], spark)
    assert read_release_outputs(tmp_path / "out" / "batch_id=1")[
        text.TEXT_FEED.name
    ] == [
        "ID b has parents List(__undefined__, é)",
        "ID é has parents List(__undefined__)",
    ]
    assert rows_of(Store(spark, f"{tmp_path}/out").log(edges.REJECTED_LINES)) == [
        (2, "odd", 1, 0)
    ]


def test_late_arriving_line_is_quarantined(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, text.maintain_from_lines, schemas.EDGE_LINES
    )
    harness.deliver([(2, "c __root__")])
    harness.deliver([(1, "c old"), (2, "c __root__")])
    assert harness.contents(maintenance.LINEAGE) == [("c", [])]
    assert harness.contents(text.LATE_LINES) == [(1, "c old")]
