"""Expressions for node ids: opaque strings compared by exact match, with two reserved values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rootline.functions.columns import ColumnOrName, as_column

# Reserved parent ids: ROOT for top-level nodes, UNDEFINED for nodes whose parent is unknown.
ROOT = "__root__"
UNDEFINED = "__undefined__"


def is_reserved(node: ColumnOrName) -> Column:
    """Check whether the id is reserved; null for a null id."""
    return as_column(node).isin(ROOT, UNDEFINED)


def is_valid_node_id(node: ColumnOrName) -> Column:
    """Check that the id is neither null nor reserved. Never returns null."""
    return as_column(node).isNotNull() & ~is_reserved(node)


def coalesce_to_root(parent: ColumnOrName) -> Column:
    """Replace a null parent with ``ROOT``."""
    return F.coalesce(parent, F.lit(ROOT))


def coalesce_to_undefined(parent: ColumnOrName) -> Column:
    """Replace a null parent with ``UNDEFINED``."""
    return F.coalesce(parent, F.lit(UNDEFINED))


def effective_parent(child: ColumnOrName, parent: ColumnOrName) -> Column:
    """Normalize an edge's parent: null becomes ``ROOT``, and a self-parent becomes ``UNDEFINED`` (detached)."""
    return F.when(as_column(child) == as_column(parent), UNDEFINED).otherwise(
        coalesce_to_root(parent)
    )
