"""Expressions for lineages: ancestor arrays, topmost first, prefixed with ``__undefined__`` if detached."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rootline.functions.columns import ColumnOrName, as_column
from rootline.functions.ids import UNDEFINED, coalesce_to_root


def top_level_lineage() -> Column:
    """Return the lineage of a node directly under the root."""
    return F.array().cast("array<string>")


def detached_lineage() -> Column:
    """Return the lineage of the top node of a detached subtree."""
    return F.array(F.lit(UNDEFINED))


def contains_node(parents: ColumnOrName, node: ColumnOrName) -> Column:
    """Check whether the lineage contains the exact node id."""
    return F.array_contains(parents, as_column(node))


def breadcrumb(parents: ColumnOrName, node: ColumnOrName) -> Column:
    """Append the node to its lineage, producing the lineage of its children."""
    return F.concat(parents, F.array(node))


def acyclic_breadcrumb(parents: ColumnOrName, node: ColumnOrName) -> Column:
    """Return the breadcrumb, or null if the lineage already contains the node (a cycle)."""
    return F.when(~contains_node(parents, node), breadcrumb(parents, node))


def ancestors(parents: ColumnOrName) -> Column:
    """Return the ancestor ids in a lineage, excluding the ``__undefined__`` sentinel."""
    return F.array_remove(parents, UNDEFINED)


def path_to_node(parents: ColumnOrName, node: ColumnOrName) -> Column:
    """Return the path from the topmost ancestor to the node, inclusive."""
    return breadcrumb(ancestors(parents), node)


def is_rooted(parents: ColumnOrName) -> Column:
    """Check whether the lineage reaches the root."""
    return ~F.get(parents, 0).eqNullSafe(UNDEFINED)


def top_ancestor(parents: ColumnOrName, node: ColumnOrName) -> Column:
    """Return the topmost non-sentinel ancestor, or the node itself if there is none."""
    return F.coalesce(F.get(parents, F.when(is_rooted(parents), 0).otherwise(1)), node)


def direct_parent(parents: ColumnOrName) -> Column:
    """Return the last element of the lineage, or ``__root__`` if it is empty."""
    return coalesce_to_root(F.try_element_at(parents, F.lit(-1)))


def array_length(ids: ColumnOrName) -> Column:
    """Return the number of elements as a bigint; null for a null array."""
    return F.array_size(ids).cast("bigint")


def path_key(parents: ColumnOrName) -> Column:
    """Build a short sort key that clusters lineages by subtree: an ancestor's key is a prefix of its descendants'.

    The key has four hex digits for each of the top 16 levels, matching Parquet's page index truncation length.
    """
    digits = F.transform(
        F.slice(parents, 1, 16),
        lambda node: F.hex(F.pmod(F.hash(node), F.lit(0xF000)) + 0x1000),
    )
    return F.array_join(digits, "")


def path_text(parents: ColumnOrName) -> Column:
    """Join the lineage with ``/``. Ids are not escaped, so this is for display only."""
    return F.array_join(parents, "/")


def report_line(node: ColumnOrName, parents: ColumnOrName) -> Column:
    """The text report's line for a node: ``ID x has parents List(a, b)``."""
    parents_text = F.array_join(parents, ", ")
    return F.concat(
        F.lit("ID "), node, F.lit(" has parents List("), parents_text, F.lit(")")
    )
