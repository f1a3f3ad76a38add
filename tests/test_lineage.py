"""Test lineages, positions, cycles and timelines against hand-computed cases and a brute-force reference."""

import pytest
from pyspark.sql import functions as F

from rootline import ROOT, UNDEFINED, EdgeHistory, resolve_edges, resolve_lineage
from rootline.operators.rollup import roll_up_sales
from rootline.operators.timeline import lineage_intervals
from rootline.plans.checkpoints import checkpoint
from tests.brute_force import (
    collect_lineage_dict,
    edge_log,
    compute_lineages,
    parse_edges,
    parse_lineages,
    generate_random_edge_log,
)
from tests.comparison import sort_rows, rows_of

SCENARIOS = {
    "top level": ("A R", "A="),
    "chain": ("A R, B A, C B", "A= B=A C=A,B"),
    "missing parent": ("C B", "B=U C=U,B"),
    "orphan chain": ("C B, B A", "A=U B=U,A C=U,A,B"),
    "late parents": ("C B, B A, A R", "A= B=A C=A,B"),
    "subtree move": ("A R, D R, B A, C B, B D", "A= B=D C=D,B D="),
    "promotion": ("A R, B A, C B, B R", "A= B= C=B"),
    "repeated edge": ("A R, B A, B A", "A= B=A"),
    "self-parent": ("A R, B A, C B, B B", "A= B=U C=U,B"),
    "placeholder stays": ("A R, C M, C A", "A= C=A M=U"),
    "self-parent undone": ("A R, B A, B B, B A", "A= B=A"),
    "self-parent, then a sibling": ("A R, B A, B B, C A", "A= B=U C=A"),
    "detach": ("A R, B A, B U", "A= B=U"),
    "declared detached": ("B U, C B", "B=U C=U,B"),
    "cycle in a rooted tree": ("A R, B A, C B, A C", "A=U B=U,A C=U,A,B"),
    "cycle of orphans": ("A B, B A", "A=U,B B=U"),
    "cycle broken elsewhere": ("A R, B A, C B, A C, C R", "A=C B=C,A C="),
    "restating does not shift a cut": ("A B, B A, A B", "A=U,B B=U"),
    "leaving and returning does": ("A B, B A, A R, A B", "A=U B=U,A"),
    "newer edges below a cycle": (
        "A B, B A, C A, D C, E D",
        "A=U,B B=U C=U,B,A D=U,B,A,C E=U,B,A,C,D",
    ),
    "reserved and null children": ("A R, R M, U M, - M", "A="),
    "null parent": ("A -", "A="),
}


@pytest.fixture(scope="module")
def resolved_scenarios(spark):
    rows = [
        row
        for name, (edges, _) in SCENARIOS.items()
        for row in parse_edges(edges, f"{name}:")
    ]
    return collect_lineage_dict(resolve_lineage(edge_log(spark, rows)))


@pytest.mark.parametrize("name", SCENARIOS)
def test_scenario(resolved_scenarios, name):
    edges, expected = SCENARIOS[name]
    actual = {
        node: parents
        for node, parents in resolved_scenarios.items()
        if node.startswith(f"{name}:")
    }
    assert actual == parse_lineages(expected, f"{name}:")
    assert compute_lineages(parse_edges(edges)) == parse_lineages(expected)


def test_ignored_tombstones_preserve_previous_parent(spark):
    log = edge_log(spark, parse_edges("A R, B A, B -, C -, D C"))
    assert collect_lineage_dict(resolve_lineage(log, "ignore")) == parse_lineages(
        "A= B=A C=U D=U,C"
    )
    with pytest.raises(ValueError, match="null_parent"):
        resolve_lineage(log, "delete")


def test_resolve_edges_breaks_cycle_at_max_id(spark):
    edges = edge_log(spark, parse_edges("B A, A B, C M, D -")).drop("seq")
    assert collect_lineage_dict(resolve_edges(edges)) == parse_lineages(
        "A=U,B B=U C=U,M M=U D="
    )


@pytest.mark.usefixtures("either_plan")
class TestAgainstBruteForce:
    rows = generate_random_edge_log(seed=2, n_hierarchies=150, n_updates=10)

    def test_intervals_match_replay_of_every_log_prefix(self, spark):
        rows = generate_random_edge_log(seed=3, n_hierarchies=12, n_updates=40)
        expected, open_intervals = [], {}
        for end, (seq, _, _) in enumerate(rows, 1):
            for node, parents in compute_lineages(rows[:end]).items():
                if node in open_intervals and open_intervals[node][1] != parents:
                    start, previous_parents = open_intervals.pop(node)
                    expected.append((node, start, seq, previous_parents))
                open_intervals.setdefault(node, (seq, parents))
        expected += [
            (node, start, None, parents)
            for node, (start, parents) in open_intervals.items()
        ]
        assert rows_of(
            lineage_intervals(EdgeHistory.of(edge_log(spark, rows)))
        ) == sort_rows(expected)

    def test_sales_rollup_counts_distinct_orders_per_ancestor(self, spark):
        paths = compute_lineages(
            generate_random_edge_log(seed=4, n_hierarchies=6, n_updates=12)
        )
        ids = [*paths, "unknown", None]
        sales = [
            (ids[n * n % len(ids)], n % 50 if n % 3 else 0, None if n % 7 == 0 else 1.5)
            for n in range(600)
        ]
        expected = []
        for node in paths:
            subtree_sales = [
                sale
                for sale in sales
                if sale[0] == node or node in paths.get(sale[0], [])
            ]
            if subtree_sales:
                revenue = (
                    sum(amount for _, _, amount in subtree_sales if amount) or None
                )
                expected.append(
                    (
                        node,
                        len(subtree_sales),
                        len({order_id for _, order_id, _ in subtree_sales}),
                        revenue,
                    )
                )
        actual = roll_up_sales(
            spark.createDataFrame(sales, "id STRING, order_id BIGINT, amount DOUBLE"),
            spark.createDataFrame(paths.items(), "id STRING, parents ARRAY<STRING>"),
        )
        assert rows_of(actual) == sort_rows(expected)


def make_chain_and_cycle(spark, depth: int, length: int):
    chain = spark.range(depth).selectExpr(
        "id AS seq", "'c' || id", f"if(id = 0, '{ROOT}', 'c' || (id - 1))"
    )
    cycle = spark.range(length).selectExpr(
        f"{depth} + id", "'r' || id", f"'r' || (id + 1) % {length}"
    )
    return chain.union(cycle).toDF("seq", "child_id", "parent_id")


def test_paths_have_no_depth_limit(spark):
    lineage = resolve_lineage(make_chain_and_cycle(spark, 1_200, 300))
    assert collect_lineage_dict(lineage.where(F.col("id").isin("c1199", "r0"))) == {
        "c1199": [f"c{level}" for level in range(1_199)],
        "r0": [UNDEFINED, *(f"r{step}" for step in range(299, 0, -1))],
    }
