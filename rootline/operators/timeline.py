"""Compute every node's lineage at every log position, as validity intervals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rootline.functions.ids import UNDEFINED, is_valid_node_id
from rootline.functions.paths import is_rooted, array_length
from rootline.operators.changelog import EdgeHistory
from rootline.operators.climbing import extend_walks
from rootline.operators.lineage import (
    EXTEND_PATH,
    WALK_GROWTH,
    handed_down,
    inherited_lineage_column,
    seed_lineage_column,
    initial_path_columns,
)
from rootline.operators.orphans import is_undeclared_at
from rootline.plans.checkpoints import SizedDataFrame, checkpoint
from rootline.plans.intervals import prepare_interval_join
from rootline.plans.joins import restrict
from rootline.plans.ordering import KeyedWindow

_INTERSECTION_BOUNDS = {
    "from_seq": "greatest(from_seq, next_from_seq)",
    "to_seq": "least(to_seq, next_to_seq)",
}


def lineage_intervals(history: EdgeHistory) -> DataFrame:
    """Return ``(id, from_seq, to_seq, parents)`` for each maximal interval over which a lineage was valid.

    The log is never replayed. A walk is valid while all of its edges are, so a single traversal
    resolves every log position by intersecting the two walks' intervals at each hop.

    A rooted interval ends only when a node on its path moves, so it is already maximal. Only detached
    intervals are shuffled and merged, since a top node can stay detached across changes in the cause.
    """
    parent_intervals, internal_intervals = _build_parent_intervals(history)
    initial_walks = internal_intervals.df.select(
        "id",
        "from_seq",
        "to_seq",
        *initial_path_columns(seed_lineage_column(), "from_seq"),
    )
    walks = extend_walks(
        internal_intervals.bounding(initial_walks, WALK_GROWTH),
        {**EXTEND_PATH, **_INTERSECTION_BOUNDS},
        prepare_join=lambda next_walks: prepare_interval_join(next_walks, "up"),
    )
    parent_paths = walks.select(
        F.col("id").alias("parent_id"),
        *_version_bound_columns(),
        handed_down(),
        "cut_id",
    )
    bounds = (F.expr(sql).alias(bound) for bound, sql in _INTERSECTION_BOUNDS.items())
    joined = prepare_interval_join(parent_paths, "parent_id")(parent_intervals)
    intervals = checkpoint(
        joined.select(
            "id",
            *bounds,
            inherited_lineage_column(seed_lineage_column()).alias("parents"),
        )
    )
    rooted = is_rooted("parents")
    return intervals.df.where(rooted).unionByName(
        _merge_equal_neighbours(intervals.where(~rooted))
    )


def with_lineage_at(facts: DataFrame, intervals: SizedDataFrame) -> DataFrame:
    """Add the node's ``parents`` as of ``seq`` to ``(id, seq, ...)`` facts, or null if it did not exist yet."""
    point_intervals = facts.withColumns(
        {"from_seq": F.col("seq"), "to_seq": F.try_add("seq", F.lit(1))}
    )
    versions = intervals.select("id", *_version_bound_columns(), "parents")
    return prepare_interval_join(versions, "id")(point_intervals).select(
        *facts.columns, "parents"
    )


def count_lineage_rewrites(intervals: DataFrame) -> DataFrame:
    """For each update ``seq`` that replaced lineages, return their count (``n_rewritten``) and maximum length."""
    replaced_by_seq = intervals.dropna(subset="to_seq").groupBy(
        F.col("to_seq").alias("seq")
    )
    return replaced_by_seq.agg(
        F.count("*").alias("n_rewritten"),
        F.max(array_length("parents")).alias("longest_path"),
    )


def _version_bound_columns() -> list[Column]:
    return [F.col(bound).alias(f"next_{bound}") for bound in ("from_seq", "to_seq")]


def _build_parent_intervals(history: EdgeHistory) -> tuple[DataFrame, SizedDataFrame]:
    """Return each node's gapless parent intervals since first seen, and the subset for nodes ever used as a parent."""
    declared_intervals = checkpoint(
        history.parent_runs().withColumnRenamed("child_id", "id")
    ).df
    by_parent = declared_intervals.where(is_valid_node_id("parent_id")).groupBy(
        F.col("parent_id").alias("id")
    )
    first_references = checkpoint(by_parent.agg(F.min("from_seq").alias("named_seq")))
    internal_intervals = checkpoint(
        restrict(
            declared_intervals,
            first_references.select("id"),
            may_skew=bool(history.by_child.hot),
        )
    )
    first_declarations = internal_intervals.df.groupBy("id").agg(
        F.min("from_seq").alias("declared_seq")
    )
    undeclared_parents = first_references.df.join(
        first_declarations.hint("merge"), "id", "left"
    ).where(is_undeclared_at("named_seq"))
    placeholder_intervals = checkpoint(
        undeclared_parents.selectExpr(
            "id",
            f"'{UNDEFINED}' AS parent_id",
            "named_seq AS from_seq",
            "declared_seq AS to_seq",
        )
    )
    return declared_intervals.unionByName(
        placeholder_intervals.df
    ), internal_intervals.union(placeholder_intervals)


def _merge_equal_neighbours(intervals: SizedDataFrame) -> DataFrame:
    """Merge each node's contiguous intervals that have the same lineage."""
    by_node = KeyedWindow.of(intervals, "id", "from_seq")
    with_previous = by_node.previous(
        intervals.df, earlier="parents", earlier_end="to_seq"
    )
    with_boundary_flags = by_node.following(
        with_previous, later="parents", later_start="from_seq"
    ).selectExpr(
        *intervals.df.columns,
        "NOT (earlier <=> parents AND earlier_end <=> from_seq) AS opens",
        "NOT (later <=> parents AND later_start <=> to_seq) AS closes",
    )
    interval_starts = by_node.following(
        with_boundary_flags.where("opens OR closes"), later_end="to_seq"
    ).where("opens")
    return interval_starts.selectExpr(
        "id", "from_seq", "if(closes, to_seq, later_end) AS to_seq", "parents"
    )
