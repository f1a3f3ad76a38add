"""Test that applying a log incrementally to a stored hierarchy matches a single batch run."""

from functools import partial
from itertools import pairwise
from uuid import uuid4

from rootline import EdgeHistory, Store, StoredHierarchy, resolve_lineage
from rootline.jobs import maintenance
from rootline.jobs.maintenance import (
    CHILDREN,
    CLOSURE,
    EDGES,
    HISTORY,
    LINEAGE,
    MOVES,
    QUARANTINE,
)
from rootline.operators.changelog import MOVE_COLUMNS, rejected_updates
from rootline.operators.closure import ancestor_closure
from tests.brute_force import (
    collect_lineage_dict,
    edge_log,
    compute_lineages,
    parse_edges,
    parse_lineages,
    generate_random_edge_log,
)
from tests.comparison import rows_of

ALL_VIEWS = (maintenance.children_view, maintenance.closure_view)


def test_incremental_batches_match_full_recompute(spark, tmp_path):
    rows = generate_random_edge_log(seed=5, n_hierarchies=300, n_updates=14)
    store = Store(spark, str(tmp_path), compact_every=2)
    hierarchy = StoredHierarchy(store, ALL_VIEWS)
    before = {}
    for start, end in pairwise([0, 2_000, 2_300, 3_000, 3_300, len(rows)]):
        hierarchy.apply(edge_log(spark, rows[start:end] + rows[:start:9]))
        after = compute_lineages(rows[:end])
        assert collect_lineage_dict(store.current(LINEAGE)) == after
        assert collect_lineage_dict(store.last_changes(HISTORY)) == {
            n: path for n, path in after.items() if before.get(n) != path
        }
        before = after

    full_log = edge_log(spark, rows)
    history = EdgeHistory.of(full_log)
    expected_children = (
        history.current_edges()
        .dropna(subset="since_seq")
        .select("parent_id", "child_id")
    )
    assert rows_of(store.current(EDGES).drop("cut_id")) == rows_of(
        history.current_edges()
    )
    assert rows_of(store.log(MOVES).drop("batch_id")) == rows_of(
        history.moves().select(*MOVE_COLUMNS)
    )
    assert rows_of(store.current(CHILDREN).select("parent_id", "child_id")) == rows_of(
        expected_children
    )
    rejected = store.log(QUARANTINE).where("reason != 'cycle'").drop("batch_id")
    assert rows_of(rejected) == rows_of(rejected_updates(full_log))
    closure = store.current(CLOSURE).select("ancestor_id", "id", "distance")
    assert rows_of(closure) == rows_of(ancestor_closure(resolve_lineage(full_log)))


def test_lineage_depends_only_on_per_child_order(spark, tmp_path):
    rows = generate_random_edge_log(seed=6, n_hierarchies=200, n_updates=10)
    hierarchy = StoredHierarchy(Store(spark, str(tmp_path)))
    for last_digits in ("036", "147", "258"):
        hierarchy.apply(
            edge_log(spark, [row for row in rows if row[1][-1] in last_digits])
        )
    assert collect_lineage_dict(hierarchy.store.current(LINEAGE)) == compute_lineages(
        rows
    )


def test_move_rewrites_only_its_subtree_and_is_idempotent(spark, tmp_path):
    rows = parse_edges("A R, D R, B A, C B, E A, X Y, B D, R A, Y X")
    hierarchy = StoredHierarchy(Store(spark, str(tmp_path)), ALL_VIEWS)
    hierarchy.apply(edge_log(spark, rows[:6]))
    hierarchy.apply(edge_log(spark, rows[6:]))
    assert collect_lineage_dict(
        hierarchy.store.last_changes(LINEAGE)
    ) == parse_lineages("B=D C=D,B")
    assert rows_of(hierarchy.store.log(QUARANTINE).select("seq", "reason")) == [
        (8, "reserved_child"),
        (9, "cycle"),
    ]

    replay_changes = hierarchy.preview(edge_log(spark, rows[6:])).changes
    assert [
        table.name for table, changes in replay_changes.items() if not changes.isEmpty()
    ] == []


def count_input_rows(spark, action) -> int:
    """Run ``action`` and return the total input rows of its stages, as reported by Spark's status store."""
    context = spark.sparkContext
    context.setJobGroup(job_group := uuid4().hex, "measured work")
    action()
    context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    status_store = context._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage).inputRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


def test_leaf_insert_and_small_move_avoid_full_scan(spark, tmp_path):
    n_nodes = 400_000
    tree = spark.range(1, n_nodes).selectExpr(
        "-id AS seq", "string(id) AS child_id", "string(id DIV 10) AS parent_id"
    )
    hierarchy = StoredHierarchy(Store(spark, str(tmp_path)))
    hierarchy.apply(tree)
    for update, n_changed in (((1, "leaf", "12345"), 1), ((2, "23456", "7"), 11)):
        assert (
            0
            < count_input_rows(
                spark, partial(hierarchy.apply, edge_log(spark, [update]))
            )
            < n_nodes / 4
        )
        assert hierarchy.store.last_changes(LINEAGE).count() == n_changed
