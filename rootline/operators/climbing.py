"""Pointer jumping: traverse parent edges to any depth in a logarithmic number of iterations.

A *walk* is a row that summarizes the path from a node (``id``) to one of its ancestors (``up``). Joining
it to the walk that starts at ``up`` doubles its length. ``up`` is null once the walk is complete.
The caller defines what a walk accumulates, such as a path or a distance.
"""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from rootline.plans.checkpoints import SizedDataFrame, checkpoint
from rootline.plans.joins import lookup_join, restrict

JoinFn = Callable[[DataFrame], DataFrame]

# Broadcast joins need no shuffle, so one iteration chains several hops and extends walks 8x.
_BROADCAST_HOPS = 7
# The optimizer's size estimate gains digits in proportion to walk length, so later iterations checkpoint to tables.
_MAX_HOPS_WITHOUT_TABLES = 512


def _lookup_by_id(ahead: SizedDataFrame) -> JoinFn:
    return lambda walks: lookup_join(walks, ahead, ["up"])


def extend_walks(
    walks: SizedDataFrame,
    update_exprs: Mapping[str, str],
    *,
    unfinished: str = "up IS NOT NULL",
    prepare_join: Callable[[SizedDataFrame], JoinFn] = _lookup_by_id,
) -> SizedDataFrame:
    """Extend all walks until none matches the ``unfinished`` predicate, and return them.

    Every ``up`` must be the ``id`` of a walk. ``update_exprs`` maps columns to SQL expressions for their new
    values. These can reference the joined walk as ``next_<column>``, which is null for a completed walk.

    Completed walks are written once and not extended again. The lookup table is pruned to the walks still
    referenced, so it soon becomes small enough to broadcast even if early iterations need a salted shuffle.
    """
    columns = walks.df.columns
    select_exprs = [f"{update_exprs.get(name, name)} AS {name}" for name in columns]
    lookup_exprs = [
        "id AS up",
        *(f"{name} AS next_{name}" for name in columns if name != "id"),
    ]

    active = lookup = walks if walks.is_tiny else checkpoint(walks.df)
    completed: list[SizedDataFrame] = []
    depth = 1
    while True:
        if not lookup.is_tiny:
            referenced_ids = active.bounding(
                active.df.selectExpr("up AS id").distinct()
            )
            lookup = checkpoint(restrict(lookup.df, referenced_ids))

        join = prepare_join(lookup.bounding(lookup.df.selectExpr(*lookup_exprs)))
        hops = _BROADCAST_HOPS if lookup.is_small else 1
        extended = active.df
        for _ in range(hops):
            extended = join(extended).selectExpr(*select_exprs)

        depth *= hops + 1
        latest = checkpoint(
            extended,
            as_table=depth > _MAX_HOPS_WITHOUT_TABLES,
            unfinished=f"count_if({unfinished})",
        )
        if not latest.metrics["unfinished"]:
            return reduce(SizedDataFrame.union, completed, latest)
        lookup = lookup.where("up IS NULL").union(latest) if completed else latest
        completed.append(latest.where("up IS NULL"))
        active = latest.where("up IS NOT NULL")
