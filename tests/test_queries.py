"""Test that every query expressible in SQL returns the same column names, types and rows as its reference SQL."""

import pytest

from rootline.queries import (
    activity,
    children,
    edges,
    geography,
    incremental,
    lineage,
    lines,
    published,
    records,
    shape,
    streams,
)
from tests.comparison import assert_matches_sql

QUERIES_AND_SQL = [
    (lineage.resolve_lineage, lineage.RESOLVE_LINEAGE_SQL),
    (
        lineage.resolve_lineage_skip_tombstones,
        lineage.RESOLVE_LINEAGE_SKIP_TOMBSTONES_SQL,
    ),
    (lineage.lineage_report, lineage.LINEAGE_REPORT_SQL),
    (lineage.lineage_as_of, lineage.LINEAGE_AS_OF_SQL),
    (lineage.lineage_validity_intervals, lineage.LINEAGE_VALIDITY_INTERVALS_SQL),
    (lineage.lineage_rewrites, lineage.LINEAGE_REWRITES_SQL),
    (lineage.updates_by_tree_at_the_time, lineage.UPDATES_BY_TREE_AT_THE_TIME_SQL),
    (lineage.lineage_seeds, lineage.LINEAGE_SEEDS_SQL),
    (lineage.self_parent_lineage, lineage.SELF_PARENT_LINEAGE_SQL),
    (lineage.rebuild_lineage_from_moves, lineage.REBUILD_LINEAGE_FROM_MOVES_SQL),
    (incremental.apply_edge_changes, incremental.APPLY_EDGE_CHANGES_SQL),
    (incremental.move_subtrees, incremental.MOVE_SUBTREES_SQL),
    (incremental.adopt_orphans, incremental.ADOPT_ORPHANS_SQL),
    (incremental.closure_changes, incremental.CLOSURE_CHANGES_SQL),
    (incremental.move_precheck, incremental.MOVE_PRECHECK_SQL),
    (incremental.maintained_lineage_dump, incremental.MAINTAINED_LINEAGE_DUMP_SQL),
    (incremental.rollback_edge_changes, incremental.ROLLBACK_EDGE_CHANGES_SQL),
    (streams.stream_output_topics, records.BACKFILL_OUTPUT_TOPICS_SQL),
    (streams.stream_lines_to_lineage, lines.LINES_TO_LINEAGE_REPORT_SQL),
    (streams.stream_lineage_partitioned, streams.PARTITIONED_LINEAGE_SQL),
    (streams.stream_category_stock, streams.CATEGORY_STOCK_SQL),
    (streams.stream_lineage, streams.RECORD_LINEAGE_SQL),
    (streams.stream_lineage_restart, streams.MONTHLY_LINEAGE_HISTORY_SQL),
    (streams.stream_moves, edges.EFFECTIVE_MOVES_SQL),
    (streams.stream_child_sets, children.CHILD_SETS_SQL),
    (streams.stream_edge_lines, streams.LINE_EDGES_SQL),
    (streams.stream_missing_parents, streams.MISSING_PARENT_ALERTS_SQL),
    (streams.stream_update_rates, streams.DAILY_UPDATE_COUNTS_SQL),
    (streams.stream_lineage_feed, streams.LINEAGE_FEED_SQL),
    (streams.stream_lineage_mirror, streams.MIRRORED_LINEAGE_SQL),
    (streams.stream_descendant_counts, streams.DESCENDANT_COUNTS_SQL),
    (edges.latest_by_key, edges.LATEST_BY_KEY_SQL),
    (edges.split_self_parent, edges.SPLIT_SELF_PARENT_SQL),
    (edges.reserved_ids, edges.RESERVED_IDS_SQL),
    (edges.normalize_parents, edges.NORMALIZE_PARENTS_SQL),
    (edges.prior_parent, edges.PRIOR_PARENT_SQL),
    (edges.effective_moves, edges.EFFECTIVE_MOVES_SQL),
    (edges.current_edges, edges.CURRENT_EDGES_SQL),
    (edges.parent_validity_intervals, edges.PARENT_VALIDITY_INTERVALS_SQL),
    (edges.rejected_edges, edges.REJECTED_EDGES_SQL),
    (records.edge_log_scan, records.EDGE_LOG_SCAN_SQL),
    (records.keyed_records_write, records.KEYED_RECORDS_WRITE_SQL),
    (records.keyed_records_read, records.KEYED_RECORDS_READ_SQL),
    (records.backfill_output_topics, records.BACKFILL_OUTPUT_TOPICS_SQL),
    (lines.edge_lines_ingest, lines.EDGE_LINES_INGEST_SQL),
    (lines.edge_lines_rejects, lines.EDGE_LINES_REJECTS_SQL),
    (lines.lines_to_lineage_report, lines.LINES_TO_LINEAGE_REPORT_SQL),
    (children.child_deltas, children.CHILD_DELTAS_SQL),
    (children.root_lineage, children.ROOT_LINEAGE_SQL),
    (children.child_sets, children.CHILD_SETS_SQL),
    (children.child_set_pages, children.CHILD_SET_PAGES_SQL),
    (children.child_set_diffs, children.CHILD_SET_DIFFS_SQL),
    (published.lineage_snapshot, published.LINEAGE_SNAPSHOT_SQL),
    (published.lineage_history, published.LINEAGE_HISTORY_SQL),
    (published.lineage_append, published.LINEAGE_APPEND_SQL),
    (published.children_with_lineage, published.CHILDREN_WITH_LINEAGE_SQL),
    (published.propagate_lineage, published.PROPAGATE_LINEAGE_SQL),
    (published.changed_lineage, published.CHANGED_LINEAGE_SQL),
    (published.published_lineage_audit, published.PUBLISHED_LINEAGE_AUDIT_SQL),
    (published.published_lineage_repair, published.PUBLISHED_LINEAGE_REPAIR_SQL),
    (published.child_set_conflicts, published.CHILD_SET_CONFLICTS_SQL),
    (published.transition_chain_breaks, published.TRANSITION_CHAIN_BREAKS_SQL),
    (shape.ancestor_closure, shape.ANCESTOR_CLOSURE_SQL),
    (shape.subtree_sizes, shape.SUBTREE_SIZES_SQL),
    (shape.top_ancestors, shape.TOP_ANCESTORS_SQL),
    (shape.subtree_extract, shape.SUBTREE_EXTRACT_SQL),
    (shape.flatten_levels, shape.FLATTEN_LEVELS_SQL),
    (shape.nested_set_numbers, shape.NESTED_SET_NUMBERS_SQL),
    (shape.hierarchy_profile, shape.HIERARCHY_PROFILE_SQL),
    (activity.subtree_churn, activity.SUBTREE_CHURN_SQL),
    (activity.move_common_ancestor, activity.MOVE_COMMON_ANCESTOR_SQL),
    (activity.widest_parents, activity.WIDEST_PARENTS_SQL),
    (activity.flapping_nodes, activity.FLAPPING_NODES_SQL),
    (activity.approx_hot_parents, activity.HOT_PARENTS_SQL),
    (geography.geo_lineage, geography.GEO_LINEAGE_SQL),
    (geography.geo_order_rollup, geography.GEO_ORDER_ROLLUP_SQL),
]

# Queries tested with split keys and on empty tables even in a non-exhaustive run.
SMOKE_TEST_QUERIES = {
    activity.flapping_nodes,
    children.child_sets,
    edges.parent_validity_intervals,
    incremental.apply_edge_changes,
    published.changed_lineage,
    published.lineage_history,
    shape.nested_set_numbers,
    streams.stream_category_stock,
    streams.stream_lines_to_lineage,
    streams.stream_output_topics,
}


def parametrize_queries(always=None):
    """Parametrize a test over all queries. If ``always`` is given, mark the other queries as exhaustive-only."""
    cases = []
    for query, sql in QUERIES_AND_SQL:
        marks = [] if always is None or query in always else [pytest.mark.exhaustive]
        cases.append(pytest.param(query, sql, id=query.__name__, marks=marks))
    return pytest.mark.parametrize(("query", "sql"), cases)


@parametrize_queries()
def test_matches_sql_on_messy_tables(spark, messy_dir, query, sql):
    assert_matches_sql(query(spark, messy_dir), sql, messy_dir)


@parametrize_queries(
    always={
        lineage.resolve_lineage,
        lines.edge_lines_ingest,
        records.keyed_records_read,
    }
)
def test_matches_sql_on_sample_tables(spark, sample_dir, query, sql):
    assert_matches_sql(query(spark, sample_dir), sql, sample_dir)


@parametrize_queries(always=SMOKE_TEST_QUERIES)
@pytest.mark.usefixtures("large_data_plans")
def test_matches_sql_with_split_keys(spark, messy_dir, query, sql):
    assert_matches_sql(query(spark, messy_dir), sql, messy_dir)


@parametrize_queries(always=SMOKE_TEST_QUERIES)
def test_matches_sql_on_empty_tables(spark, empty_dir, query, sql):
    assert_matches_sql(query(spark, empty_dir), sql, empty_dir)
