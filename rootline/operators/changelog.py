"""Derive moves and current edges from a changelog of ``child -> parent`` updates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rootline.functions.columns import ColumnOrName
from rootline.functions.ids import (
    effective_parent,
    is_valid_node_id,
    is_reserved,
    coalesce_to_undefined,
)
from rootline.plans.ordering import KeyedWindow

NullParent = Literal["root", "ignore"]

MOVE_COLUMNS = ("seq", "child_id", "old_parent_id", "new_parent_id")


def latest_by_key(
    log: DataFrame, keys: Sequence[str], order: ColumnOrName = "seq"
) -> DataFrame:
    """Return the latest row per key, preserving nulls. Hot keys are partially aggregated before the shuffle."""
    value_columns = [name for name in log.columns if name not in keys]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), order).alias("_latest")
    )
    return latest.select(*keys, "_latest.*")


def split_self_parent(edge_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the log into self-parent updates and all other updates."""
    is_self_parent = F.col("child_id").eqNullSafe(F.col("parent_id"))
    return edge_log.where(is_self_parent), edge_log.where(~is_self_parent)


def first_seq_sent_from(edge_log: DataFrame, cutoff: datetime) -> int | None:
    """Return the lowest ``seq`` sent at or after ``cutoff``, or ``None`` if there is none."""
    return (
        edge_log.where(F.col("sent_at") >= F.lit(cutoff)).agg(F.min("seq")).first()[0]
    )


def split_at(edge_log: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split the log at the first ``seq`` sent at or after ``cutoff``. Late-arriving rows keep their log position."""
    split_seq = first_seq_sent_from(edge_log, cutoff)
    is_earlier = F.lit(True) if split_seq is None else F.col("seq") < split_seq
    return edge_log.where(is_earlier), edge_log.where(~is_earlier)


def filter_sent_before(edge_log: DataFrame, cutoff: datetime) -> DataFrame:
    """Return updates with an event time before ``cutoff``, regardless of when they arrived."""
    return edge_log.where(F.col("sent_at") < F.lit(cutoff))


def normalize(edge_log: DataFrame, null_parent: NullParent = "root") -> DataFrame:
    """Drop null and reserved children, and map null parents and self-parents to reserved ids.

    With ``null_parent="ignore"``, null-parent rows are dropped as tombstones and the previous edge stays in effect.
    The added ``is_self_parent`` column distinguishes self-parents from explicitly detached nodes.
    """
    if null_parent not in get_args(NullParent):
        raise ValueError(
            f"null_parent must be one of {get_args(NullParent)}, not {null_parent!r}"
        )
    valid = edge_log.where(is_valid_node_id("child_id"))
    if null_parent == "ignore":
        valid = valid.where(F.col("parent_id").isNotNull())
    is_self_parent = F.col("child_id").eqNullSafe(F.col("parent_id"))
    return valid.withColumns(
        {
            "parent_id": effective_parent("child_id", "parent_id"),
            "is_self_parent": is_self_parent,
        }
    )


def rejected_updates(edge_log: DataFrame, *extra_columns: str) -> DataFrame:
    """Return distinct updates that fail row-level validation, with ``extra_columns`` and a rejection ``reason``."""
    reason = (
        F.when(F.col("child_id").isNull(), "null_child")
        .when(is_reserved("child_id"), "reserved_child")
        .when(F.col("child_id") == F.col("parent_id"), "self_parent")
    )
    checked = edge_log.select(
        "seq", "child_id", "parent_id", *extra_columns, reason.alias("reason")
    )
    return checked.where(F.col("reason").isNotNull()).distinct()


def is_move() -> Column:
    """Return whether a transition changes the parent."""
    return F.col("old_parent_id") != F.col("new_parent_id")


def current_edge_aggregates() -> list[Column]:
    """Return the aggregate expressions that reduce a child's transitions to its current edge."""
    return [
        F.max_by("new_parent_id", "seq").alias("parent_id"),
        F.max(F.when(is_move(), F.col("seq"))).alias("since_seq"),
        F.max("seq").alias("last_seq"),
        F.max_by("is_self_parent", "seq").alias("is_self_parent"),
    ]


@dataclass(frozen=True)
class EdgeHistory:
    """A normalized edge log with a window partitioned by child and ordered by ``seq``."""

    updates: DataFrame
    by_child: KeyedWindow

    @classmethod
    def of(cls, edge_log: DataFrame, null_parent: NullParent = "root") -> EdgeHistory:
        """Normalize ``(seq, child_id, parent_id, ...)`` rows and detect hot child keys once."""
        updates = normalize(edge_log, null_parent)
        return cls(updates, KeyedWindow.of(updates, "child_id", "seq"))

    def transitions(self) -> DataFrame:
        """Return each distinct update with ``old_parent_id``, ``new_parent_id`` and ``is_first``."""
        with_previous = self.by_child.previous(self.updates, old_parent_id="parent_id")
        defaults = {
            "is_first": F.col("old_parent_id").isNull(),
            "old_parent_id": coalesce_to_undefined("old_parent_id"),
        }
        return with_previous.withColumns(defaults).withColumnRenamed(
            "parent_id", "new_parent_id"
        )

    def moves(self) -> DataFrame:
        """Return transitions that change the parent. Parents A, B, A yield three moves; A, A yield one."""
        return self.transitions().where(is_move())

    def changes(self) -> DataFrame:
        """Return moves plus the first rows of children declared under ``__undefined__``, which are not moves."""
        return self.transitions().where(F.col("is_first") | is_move())

    def current_edges(self) -> DataFrame:
        """Return each child's current parent, when it took effect (``since_seq``) and last update (``last_seq``)."""
        return self.transitions().groupBy("child_id").agg(*current_edge_aggregates())

    def parent_runs(self) -> DataFrame:
        """Return one row per interval ``[from_seq, to_seq)`` in which a child's parent was unchanged."""
        run_starts = self.changes().select(
            "child_id", F.col("new_parent_id").alias("parent_id"), "seq"
        )
        return self.by_child.following(run_starts, to_seq="seq").withColumnRenamed(
            "seq", "from_seq"
        )

    def parent_versions(self) -> DataFrame:
        """Return parent runs with a 1-based ``version`` and an update count, ``n_rows``."""
        is_run_start = (F.col("is_first") | is_move()).cast("bigint")
        versioned = self.by_child.running_total(
            self.transitions(), "version", is_run_start
        )
        runs = versioned.groupBy(
            "child_id", "version", F.col("new_parent_id").alias("parent_id")
        ).agg(F.min("seq").alias("seq"), F.count("*").alias("n_rows"))
        return self.by_child.following(runs, to_seq="seq").withColumnRenamed(
            "seq", "from_seq"
        )
