"""Test that jobs run through the CLI write the expected tables and files."""

from pathlib import Path

import pytest

from rootline import Store, cli, latest_release, schemas
from rootline.jobs import edges, maintenance
from rootline.jobs.resolve import OutputNames
from rootline.operators.children import paginate_child_sets
from rootline.plans.checkpoints import checkpoint
from rootline.queries.dataset import table, table_path
from rootline.queries.edges import REJECTED_EDGES_SQL
from rootline.sources import records
from tests.brute_force import (
    EDGE_COLUMNS,
    collect_lineage_dict,
    parse_edges,
    parse_lineages,
)
from tests.comparison import assert_matches_sql, rows_of, read_release_outputs
from tests.conftest import LARGE_DATA_SETTINGS, session_settings
from tests.messy_tables import write_rows


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a CLI command and returns its output directory, named after the command."""

    def run_command(command: str, source: str | None, *options: str) -> str:
        output = str(tmp_path / command)
        cli.main(
            [
                command,
                "--output",
                output,
                *(["--source", source] if source else []),
                *options,
            ],
            spark,
        )
        return output

    return run_command


def read_report_lines(output: str) -> list[str]:
    files = sorted(Path(output, "run=0", "report").glob("part-*"))
    return b"".join(path.read_bytes() for path in files).decode().split("\n")[:-1]


@pytest.mark.parametrize("command", [*cli.BATCH_JOBS, *cli.STREAMING_JOBS])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0
    assert "--output" in capsys.readouterr().out


def test_resolve_quarantines_rejected_edges_and_can_be_rerun(spark, run, messy_dir):
    first = latest_release(spark, run("resolve", table_path(messy_dir, "edge_log")))
    second = latest_release(spark, run("resolve", table_path(messy_dir, "edge_log")))
    assert first.folder != second.folder
    assert collect_lineage_dict(first.read("lineage")) == collect_lineage_dict(
        second.read("lineage")
    )
    assert_matches_sql(second.read("quarantine"), REJECTED_EDGES_SQL, messy_dir)


def test_resolve_lines_reads_and_writes_plain_text(spark, run, tmp_path):
    (tmp_path / "edges.txt").write_text(
        "é __root__ b é\nlonely\nc c __root__ b\nx y\ny x\n", encoding="utf-8"
    )
    output = run("resolve-lines", str(tmp_path / "edges.txt"), "--plain-text")
    assert sorted(read_report_lines(output)) == [
        "ID b has parents List(é)",
        "ID c has parents List(__undefined__)",
        "ID x has parents List(__undefined__, y)",
        "ID y has parents List(__undefined__)",
        "ID é has parents List()",
    ]
    release = latest_release(spark, output)
    assert rows_of(release.read("refused_lines")) == [(2, "lonely", 1)]
    assert [row[-1] for row in rows_of(release.read("quarantine"))] == [
        "self_parent",
        "reserved_child",
        "cycle",
    ]


def test_dumps_are_complete_and_history_is_in_log_order(spark, run, messy_dir):
    versions = {
        seq: (node, parents)
        for seq, node, parents in rows_of(table(spark, messy_dir, "lineage_log"))
    }
    lines = [
        (node, f"ID {node} has parents List({', '.join(parents)})")
        for node, parents in versions.values()
    ]
    assert read_report_lines(run("dump-all", table_path(messy_dir, "lineage_log"))) == [
        line for _, line in lines
    ]
    assert sorted(
        read_report_lines(run("dump", table_path(messy_dir, "lineage_log")))
    ) == sorted(dict(lines).values())


def test_load_lines_appends_only_new_lines_on_rerun(spark, run, tmp_path):
    lines = [(1, "a b c d"), (2, "odd"), (3, "e f")]
    for name, batch in (("first", lines[:2]), ("same", lines[:2]), ("more", lines)):
        store = Store(
            spark,
            run(
                "load-lines",
                write_rows(tmp_path / f"{name}.parquet", batch, schemas.EDGE_LINES),
            ),
        )
    loaded = store.log(edges.LOADED_EDGES).select("seq", "child_id", "batch_id")
    assert rows_of(loaded) == [(1, "a", 0), (2, "c", 0), (3, "e", 2)]
    assert rows_of(store.log(edges.REJECTED_LINES)) == [(2, "odd", 1, 0)]


def test_backfill_writes_each_topic_under_its_configured_name(spark, run, messy_dir):
    output = run(
        "backfill", table_path(messy_dir, "source_records"), "--names", "m,d,c,l"
    )
    assert sorted(path.name for path in Path(output, "run=0").iterdir()) == [
        "c",
        "d",
        "l",
        "m",
        "quarantine",
    ]
    for invalid_name in ("children", "quarantine", "../elsewhere", "_hidden", ""):
        with pytest.raises(ValueError, match="Output names"):
            OutputNames(moves=invalid_name)


def test_multi_page_child_set_round_trips_as_one_record(spark):
    children = ["", '"', "[", "a,b", "x]"]
    deltas = [
        (1, "emptied", "a", False),
        *((2, "p", child, True) for child in children),
    ]
    pages = paginate_child_sets(
        checkpoint(spark.createDataFrame(deltas, schemas.CHILD_DELTAS)), page_size=2
    )
    decoded = records.decode_records(
        records.encode_child_sets(pages).selectExpr("*", "'children' AS topic")
    )
    assert rows_of(decoded.select("id", "children")) == [
        ("emptied", []),
        ("p", children),
    ]


@pytest.mark.parametrize("command", cli.ORDERED_JOBS)
def test_ordered_stream_has_no_files_per_batch_option(command, capsys):
    with pytest.raises(SystemExit):
        cli.main([command, "--help"])
    assert "--files-per-batch" not in capsys.readouterr().out


def test_load_lines_rejects_out_of_order_lines(spark, run, tmp_path):
    output = run(
        "load-lines",
        write_rows(tmp_path / "new.parquet", [(2, "c new")], schemas.EDGE_LINES),
    )
    with pytest.raises(ValueError, match="Line 1 is new"):
        run(
            "load-lines",
            write_rows(
                tmp_path / "both.parquet",
                [(1, "c old"), (2, "c new")],
                schemas.EDGE_LINES,
            ),
        )
    assert rows_of(
        Store(spark, output).log(edges.LOADED_EDGES).select("parent_id")
    ) == [("new",)]


def test_exported_records_round_trip(spark, run, messy_dir):
    logs = {
        "edge-log": "edge_log",
        "moves": "parent_transitions",
        "deltas": "child_transitions",
        "child-sets": "child_set_log",
        "lineage": "lineage_log",
    }
    options = [
        f"--{option}={table_path(messy_dir, name)}" for option, name in logs.items()
    ]
    release = latest_release(spark, run("export-records", None, *options))
    decoded = records.decode_records(
        release.read_all([topic.name for topic in records.PUBLISHED_TOPICS], "topic")
    )
    assert rows_of(decoded.select("status").distinct()) == [("ok",)]
    for topic, name in (
        (records.DELTAS_TOPIC, "child_transitions"),
        (records.LINEAGE_TOPIC, "lineage_log"),
    ):
        topic_rows = records.select_valid_topic_rows(
            decoded.withColumnRenamed("seq", "record_offset"), topic
        )
        assert rows_of(topic_rows) == rows_of(table(spark, messy_dir, name).distinct())


def test_repair_is_idempotent_and_passes_audit(spark, run, messy_dir):
    repaired = latest_release(
        spark, run("repair", table_path(messy_dir, "lineage_log"))
    )
    assert not repaired.read("corrections").isEmpty()
    assert (
        latest_release(spark, run("repair", repaired.path("snapshot")))
        .read("corrections")
        .isEmpty()
    )
    assert (
        latest_release(spark, run("audit", repaired.path("snapshot")))
        .read("findings")
        .isEmpty()
    )


@pytest.mark.usefixtures("either_plan")
def test_propagation_reports_rejected_parents(spark, run, tmp_path):
    children = list("bcdefghijklmnopqrstuvwxyz")
    child_sets_path = write_rows(
        tmp_path / "sets.parquet",
        [(1, "a", children), (2, "b", ["a"])],
        schemas.CHILD_SET_LOG,
    )
    lineage_path = write_rows(
        tmp_path / "paths.parquet",
        [(1, "a", ["a", "b"]), (2, "b", ["a"])],
        schemas.LINEAGE_LOG,
    )
    release = latest_release(
        spark,
        run(
            "propagate",
            None,
            "--child-sets",
            child_sets_path,
            "--lineage",
            lineage_path,
        ),
    )
    assert rows_of(release.read("candidates")) == [("b", "a", ["a", "b"])]
    assert rows_of(release.read("refused")) == [("a", ["a", "b"], children)]


def test_exported_subtree_resolves_to_same_lineage(spark, run, sample_dir):
    output = run(
        "export-subtree",
        table_path(sample_dir, "edge_log"),
        "--top-id",
        "shared:backlog",
    )
    subtree = latest_release(spark, output)
    reloaded = latest_release(spark, run("resolve", subtree.path("edge_log")))
    assert (
        collect_lineage_dict(reloaded.read("lineage"))
        == collect_lineage_dict(subtree.read("lineage"))
        != {}
    )


def test_batch_loaded_store_supports_precheck_and_streaming_updates(
    spark, run, tmp_path
):
    rows = parse_edges("A R, B A, C M, B A, A B, M B, D C")
    store_dir = run(
        "apply", write_rows(tmp_path / "old.parquet", rows[:3], EDGE_COLUMNS)
    )
    precheck_dir = run(
        "precheck",
        write_rows(tmp_path / "new.parquet", rows[3:], EDGE_COLUMNS),
        "--stored",
        store_dir,
    )
    verdicts = latest_release(spark, precheck_dir).read("verdicts")
    assert [row[2:] for row in rows_of(verdicts)] == [
        ("repeat", 0),
        ("cycle", 1),
        ("ok", 1),
        ("detached", 0),
    ]

    write_rows(
        tmp_path / "drop" / "1.parquet", [(6, b"M", b"B", None)], schemas.SOURCE_RECORDS
    )
    cli.main(
        [
            "stream",
            f"--source={tmp_path}/drop",
            f"--output={store_dir}",
            f"--checkpoint-dir={tmp_path}/state",
        ],
        spark,
    )
    assert collect_lineage_dict(
        Store(spark, store_dir).current(maintenance.LINEAGE)
    ) == parse_lineages("A= B=A M=A,B C=A,B,M")

    versions = read_report_lines(
        run("dump-store", None, "--stored", store_dir, "--mode", "all")
    )
    assert [line[3] for line in versions] == list("ABCMCM")
    assert versions[-1] == "ID M has parents List(A, B)"


@pytest.mark.parametrize(
    ("command", "inputs"),
    [
        ("resolve", {"source": "edge_log"}),
        ("resolve-lines", {"source": "edge_lines"}),
        ("backfill", {"source": "source_records"}),
        ("recover", {"source": "parent_transitions"}),
        ("repair", {"source": "lineage_log"}),
        ("propagate", {"child-sets": "child_set_log", "lineage": "lineage_log"}),
        ("export-intervals", {"source": "edge_log"}),
    ],
)
def test_large_data_plans_write_same_tables_as_default_plans(
    spark, tmp_path, messy_dir, command, inputs
):
    options = [
        f"--output={tmp_path}",
        *(f"--{flag}={table_path(messy_dir, name)}" for flag, name in inputs.items()),
    ]
    cli.main([command, *options], spark)
    with session_settings(spark, LARGE_DATA_SETTINGS):
        cli.main([command, *options], spark)
    assert len(read_release_outputs(tmp_path / "run=0")) > 1
    assert read_release_outputs(tmp_path / "run=0") == read_release_outputs(
        tmp_path / "run=1"
    )
