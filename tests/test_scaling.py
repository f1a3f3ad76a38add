"""Tests that jobs avoid unnecessary shuffles, broadcasts and recomputation."""

from datetime import UTC, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rootline import (
    ROOT,
    UNDEFINED,
    EdgeHistory,
    Store,
    StoredHierarchy,
    resolve_lineage,
    schemas,
)
from rootline.jobs import exports, published
from rootline.jobs.maintenance import LINEAGE
from rootline.operators import impact, timeline, versions
from rootline.operators import lineage as resolving
from rootline.operators.children import paginate_child_sets
from rootline.operators.impact import precheck_moves
from rootline.operators.lineage import resolve_history
from rootline.operators.nodes import inner_nodes
from rootline.plans import settings
from rootline.plans.checkpoints import checkpoint
from rootline.plans.ordering import KeyedWindow
from rootline.queries.activity import MOVE_COMMON_ANCESTOR_SQL, move_common_ancestor
from rootline.queries.lineage import updates_by_tree_at_the_time
from rootline.sinks.store import Table
from rootline.streaming import partitioned, topics
from tests.brute_force import (
    collect_lineage_dict,
    edge_log,
    compute_lineages,
    generate_random_edge_log,
)
from tests.comparison import assert_matches_sql, rows_of
from tests.conftest import session_settings
from tests.messy_tables import write_rows


def spy_on_calls(monkeypatch, target, name: str) -> list[tuple]:
    """Patch a function with a spy and return the list that records each call's arguments."""
    calls, original = [], getattr(target, name)
    monkeypatch.setattr(
        target, name, lambda *args: calls.append(args) or original(*args)
    )
    return calls


def test_interval_merge_shuffles_only_detached_intervals(spark, monkeypatch):
    rows = generate_random_edge_log(seed=3, n_hierarchies=30, n_updates=14)
    expected, open_intervals = [], {}
    for end, (seq, *_) in enumerate(rows, 1):
        for node, path in compute_lineages(rows[:end]).items():
            if node in open_intervals and open_intervals[node][1] != path:
                start_seq, old_path = open_intervals.pop(node)
                expected.append((node, start_seq, seq, old_path))
            open_intervals.setdefault(node, (seq, path))
    expected += [
        (node, start_seq, None, path)
        for node, (start_seq, path) in open_intervals.items()
    ]

    merge_calls = spy_on_calls(monkeypatch, timeline, "_merge_equal_neighbours")
    assert rows_of(
        timeline.lineage_intervals(EdgeHistory.of(edge_log(spark, rows)))
    ) == sorted(expected)
    assert rows_of(merge_calls[0][0].df.select(F.get("parents", 0)).distinct()) == [
        (UNDEFINED,)
    ]


@pytest.mark.usefixtures("large_data_plans")
def test_large_batch_joins_store_without_prefiltering(spark, tmp_path, monkeypatch):
    rows = generate_random_edge_log(seed=4, n_hierarchies=200, n_updates=14)
    hierarchy = StoredHierarchy(Store(spark, str(tmp_path)))
    hierarchy.apply(edge_log(spark, rows[:1_600]))
    fetch_calls = spy_on_calls(monkeypatch, versions, "fetch")
    hierarchy.apply(edge_log(spark, rows[1_550:]))
    assert not fetch_calls
    assert collect_lineage_dict(hierarchy.store.current(LINEAGE)) == compute_lineages(
        rows
    )


@pytest.mark.parametrize(("n_arrived", "n_broadcasts"), [(50, 1), (1_000, 0)])
def test_batch_keys_are_broadcast_only_when_log_is_much_larger(
    spark, tmp_path, monkeypatch, n_arrived, n_broadcasts
):
    store = Store(spark, str(tmp_path))
    seen = Table("seen", "id BIGINT", sorted_by="id")
    store.commit(0, {seen: spark.range(1_000)})
    broadcast_calls = spy_on_calls(monkeypatch, F, "broadcast")
    with session_settings(spark, {settings.BROADCAST_BYTES: "20000"}):
        unlogged_df = store.unlogged(
            seen, checkpoint(spark.range(990, 990 + n_arrived)), ["id"]
        )
    assert rows_of(unlogged_df) == [(n,) for n in range(1_000, 990 + n_arrived)]
    assert len(broadcast_calls) == n_broadcasts


@pytest.mark.usefixtures("either_plan")
def test_current_edges_from_partitioned_records_avoid_broadcast(spark, monkeypatch):
    rows = [
        (n // 2 << 30, n % 2, "hot", "a" if n < 151 else "b", 1_000 - n)
        for n in range(200)
    ]
    rows += [
        (1, 0, "unplaced", UNDEFINED, 5),
        (2, 0, "left", "a", 6),
        (3, 0, "left", UNDEFINED, 7),
    ]
    records_df = spark.createDataFrame(
        rows + rows[::7],
        "seq BIGINT, partition_id INT, child_id STRING, parent_id STRING, sent_at BIGINT",
    ).withColumns(
        {"sent_at": F.timestamp_micros("sent_at"), "is_self_parent": F.lit(False)}
    )
    broadcast_calls = spy_on_calls(monkeypatch, F, "broadcast")
    edges_df = partitioned._current_edges(checkpoint(records_df)).df.select(
        "child_id", "parent_id", "since_seq", "last_seq"
    )
    assert rows_of(edges_df) == [
        ("hot", "b", 849, 99 << 30),
        ("left", UNDEFINED, 7, 3),
        ("unplaced", UNDEFINED, None, 1),
    ]
    assert not broadcast_calls


def with_row_counter(df):
    """Return a DataFrame with the same rows and an accumulator that counts them as they are computed."""
    row_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), row_counter


def test_precheck_computes_each_node_once(spark):
    log_df = edge_log(
        spark, [(1, "a", ROOT), (2, "b", "a"), (3, "c", "b"), (4, "d", "d")]
    )
    nodes_df, row_counter = with_row_counter(
        resolve_history(EdgeHistory.of(log_df)).nodes
    )
    verdicts_df = precheck_moves(
        nodes_df, edge_log(spark, [(5, "a", "c"), (6, "c", "b"), (7, UNDEFINED, "a")])
    )
    assert rows_of(verdicts_df) == [
        (5, "a", "cycle", 2),
        (6, "c", "repeat", 0),
        (7, UNDEFINED, "bad_child", 0),
    ]
    assert row_counter.value == 4


def test_ancestor_traversal_broadcasts_only_referenced_paths(spark, monkeypatch):
    edges = [("top", ROOT), *((f"shelf {n}", "top") for n in range(500))]
    edges += [(f"item {n}", f"shelf {n}") for n in range(500)]
    rows = [(seq, *edge) for seq, edge in enumerate(edges)]
    broadcast_calls = spy_on_calls(monkeypatch, F, "broadcast")
    with session_settings(spark, {settings.BROADCAST_BYTES: "1000000"}):
        assert collect_lineage_dict(
            resolve_lineage(edge_log(spark, rows))
        ) == compute_lineages(rows)
    assert {df.count() for (df,) in broadcast_calls if "next_trail" in df.columns} == {
        1
    }


def test_mostly_updated_table_is_read_without_broadcast(spark, tmp_path, monkeypatch):
    store = Store(spark, str(tmp_path))
    stock = Table("stock", "id BIGINT, amount INT", ("id",), "amount > 0")
    store.commit(0, {stock: spark.range(1_000).selectExpr("id", "5 AS amount")})
    store.commit(
        1, {stock: spark.range(1, 1_000).selectExpr("id", "int(id % 2) AS amount")}
    )
    broadcast_calls = spy_on_calls(monkeypatch, F, "broadcast")
    with session_settings(spark, {settings.BROADCAST_BYTES: "20000"}):
        assert rows_of(store.current(stock)) == [
            (0, 5),
            *((n, 1) for n in range(1, 1_000, 2)),
        ]
    assert not broadcast_calls


def test_export_computes_lineage_once_for_report_and_table(
    spark, tmp_path, monkeypatch
):
    lineage_df, row_counter = with_row_counter(
        spark.sql("SELECT 'b' AS id, array('a') AS parents")
    )
    monkeypatch.setattr(exports, "_lineage", lambda *_: lineage_df)
    release = exports.export_report(spark, "unused", str(tmp_path))
    assert rows_of(release.read("lines")) == [("b", "ID b has parents List(a)")]
    assert rows_of(spark.read.text(release.path("report"))) == [
        ("ID b has parents List(a)",)
    ]
    assert row_counter.value == 1


def test_updates_are_joined_only_to_path_prefixes(spark, tmp_path, monkeypatch):
    edges = [("a", ROOT), ("b", "a"), ("c", "b"), ("d", "c"), ("a", "lost"), ("e", "d")]
    rows = [
        (seq, *edge, datetime(2024, 1, 5, tzinfo=UTC)) for seq, edge in enumerate(edges)
    ]
    write_rows(tmp_path / "edge_log.parquet", rows, schemas.EDGE_LOG)
    join_calls = spy_on_calls(monkeypatch, timeline, "with_lineage_at")
    counts_df = updates_by_tree_at_the_time(spark, str(tmp_path))
    assert rows_of(counts_df) == [(202401, "a", True, 4), (202401, "lost", False, 2)]
    assert join_calls[0][1].df.agg(F.max(F.size("parents"))).first()[0] == 2


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "0"])
def test_pagination_ranks_only_child_sets_exceeding_page_size(
    spark, monkeypatch, broadcast_bytes
):
    rows = [(parent, child, True) for parent in ("wide", None) for child in "cab"]
    rows += [
        ("full", "b", True),
        ("full", "a", True),
        ("full", "c", False),
        ("emptied", "a", False),
    ]
    pairs_df = checkpoint(
        spark.createDataFrame(rows, "parent_id STRING, child_id STRING, is_add BOOLEAN")
    )
    ranking_calls = spy_on_calls(monkeypatch, KeyedWindow, "running_total")
    with session_settings(spark, {settings.BROADCAST_BYTES: broadcast_bytes}):
        assert rows_of(paginate_child_sets(pairs_df, page_size=2)) == [
            (None, 0, ["a", "b"]),
            (None, 1, ["c"]),
            ("emptied", 0, []),
            ("full", 0, ["a", "b"]),
            ("wide", 0, ["a", "b"]),
            ("wide", 1, ["c"]),
        ]
    assert ranking_calls[0][1].count() == 6


def test_published_child_sets_are_built_from_net_batch_changes(
    spark, tmp_path, monkeypatch
):
    store = Store(spark, str(tmp_path))
    tables = topics.topic_tables()
    hierarchy = StoredHierarchy(store, [partial(topics._topics_view, store, tables)])
    membership_calls = spy_on_calls(monkeypatch, topics, "memberships")
    child_sets_df = hierarchy.preview(
        edge_log(spark, [(seq, "c", "ab"[seq % 2]) for seq in range(50)])
    ).changes[tables[2]]
    assert rows_of(
        child_sets_df.selectExpr("string(record_key)", "string(record_value)")
    ) == [
        (UNDEFINED, '{"children":[]}'),
        ("a", '{"children":[]}'),
        ("b", '{"children":["c"]}'),
    ]
    assert membership_calls[0][0].count() == 1


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_resolve_lineage_skips_internal_node_lookup(spark, monkeypatch):
    rows = generate_random_edge_log(seed=8, n_hierarchies=60, n_updates=14)
    lookup_calls = spy_on_calls(monkeypatch, resolving, "inner_nodes")
    assert collect_lineage_dict(
        resolve_lineage(edge_log(spark, rows))
    ) == compute_lineages(rows)
    assert not lookup_calls


def test_latest_skips_deduplication_until_keys_can_have_multiple_versions(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path))
    stock = Table("stock", "amount INT, id BIGINT", ("id",))
    store.commit(0, {stock: spark.range(2).selectExpr("5 AS amount", "id")})
    assert "Aggregate" not in get_executed_plan(store.versions(stock).latest())
    assert rows_of(store.versions(stock).latest()) == [(0, 5, 0), (1, 5, 0)]
    store.commit(1, {stock: spark.range(1).selectExpr("7 AS amount", "id")})
    assert rows_of(store.versions(stock).latest()) == [(0, 7, 1), (1, 5, 0)]


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "0"])
def test_dump_selects_latest_lineages_without_shuffling_full_rows(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    store, latest_by_id = Store(spark, f"{tmp_path}/store", compact_every=2), {}
    for batch in range(3):
        changes_df = spark.range(0, 600, batch + 1).selectExpr(
            "string(id) AS id", f"array('{batch}') AS parents"
        )
        store.commit(batch, {LINEAGE: changes_df})
        latest_by_id |= {
            n: (batch, str(n), f"ID {n} has parents List({batch})")
            for n in range(0, 600, batch + 1)
        }
    full_row_shuffle_calls = spy_on_calls(monkeypatch, versions.VersionedRows, "latest")
    with session_settings(spark, {settings.BROADCAST_BYTES: broadcast_bytes}):
        release = published.dump_store(spark, store.root, f"{tmp_path}/dump")
    report_text = "".join(
        part.read_text() for part in sorted(Path(release.path("report")).glob("part-*"))
    )
    assert rows_of(release.read("lines")) == sorted(latest_by_id.values())
    assert report_text.splitlines() == [
        line for _, _, line in sorted(latest_by_id.values())
    ]
    assert not full_row_shuffle_calls


def test_parent_lineage_covers_all_historical_parents_without_join(spark):
    rows = generate_random_edge_log(seed=9, n_hierarchies=100, n_updates=14)
    parent_ids = {parent for _, child, parent in rows if parent != child}
    parent_lineage_df = resolve_history(
        EdgeHistory.of(edge_log(spark, rows))
    ).parent_lineage
    assert "Join" not in get_executed_plan(parent_lineage_df)
    assert collect_lineage_dict(parent_lineage_df) == {
        node: path
        for node, path in compute_lineages(rows).items()
        if node in parent_ids
    }


@pytest.mark.usefixtures("large_data_plans")
def test_large_move_set_joins_ancestor_chains_without_prefiltering(
    spark, tmp_path, monkeypatch
):
    rows = [
        (*row, datetime(2024, 1, 5, tzinfo=UTC))
        for row in generate_random_edge_log(seed=10, n_hierarchies=30, n_updates=14)
    ]
    write_rows(tmp_path / "edge_log.parquet", rows, schemas.EDGE_LOG)
    monkeypatch.setattr(
        impact,
        "restrict",
        lambda *_, **__: pytest.fail("The chains were filtered first"),
    )
    assert_matches_sql(
        move_common_ancestor(spark, str(tmp_path)),
        MOVE_COMMON_ANCESTOR_SQL,
        str(tmp_path),
    )


@pytest.mark.parametrize(("n_siblings", "is_broadcast"), [(10, True), (2, False)])
def test_parent_ids_are_broadcast_only_when_far_fewer_than_nodes(
    spark, n_siblings, is_broadcast
):
    nodes_df = checkpoint(
        spark.range(1_000).selectExpr(
            "string(id) AS id", f"string(id DIV {n_siblings}) AS parent_id"
        )
    )
    with session_settings(spark, {settings.BROADCAST_BYTES: "20000"}):
        internal_nodes_df = inner_nodes(nodes_df)
    assert rows_of(internal_nodes_df) == sorted(
        (str(n), str(n // n_siblings)) for n in range(1_000 // n_siblings)
    )
    assert ("Broadcast" in get_executed_plan(internal_nodes_df)) == is_broadcast


@pytest.mark.usefixtures("large_data_plans")
@pytest.mark.parametrize(("n_copies", "n_shuffles"), [(2, 1), (2_000, 2)])
def test_large_batch_is_shuffled_once_unless_heavily_duplicated(
    spark, tmp_path, n_copies, n_shuffles
):
    store = Store(spark, str(tmp_path))
    seen = Table("seen", "id BIGINT", sorted_by="id")
    store.commit(0, {seen: spark.range(1_000)})
    batch_df = (
        spark.range(500, 1_500)
        .union(spark.range(n_copies).selectExpr("1234L"))
        .selectExpr("id", "id % 7 AS day")
    )
    unlogged_df = store.unlogged(seen, checkpoint(batch_df), ["id"])
    assert get_executed_plan(unlogged_df).count("Exchange") == n_shuffles + 1
    assert rows_of(unlogged_df) == [(n, n % 7) for n in range(1_000, 1_500)]
