"""Build a single hierarchy from dimension tables linked by foreign keys."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rootline.functions.ids import ROOT, coalesce_to_root


@dataclass(frozen=True)
class Level:
    """A hierarchy level: a table with expressions for the node id and, below the top level, the parent id."""

    table: DataFrame
    node: Column
    parent: Column | None = None


def node_id(prefix: str, key_col: str) -> Column:
    """A key as a node id, with a prefix that keeps the tables apart. Null stays null."""
    return F.concat(F.lit(prefix), F.col(key_col).cast("string"))


def build_foreign_key_edges(levels: Iterable[Level]) -> DataFrame:
    """Return one ``(child_id, parent_id)`` edge per row. A null foreign key attaches the node to the root."""

    def build_level_edges(level: Level) -> DataFrame:
        parent_id = (
            F.lit(ROOT) if level.parent is None else coalesce_to_root(level.parent)
        )
        return level.table.select(
            level.node.alias("child_id"), parent_id.alias("parent_id")
        )

    return reduce(DataFrame.unionByName, map(build_level_edges, levels))
