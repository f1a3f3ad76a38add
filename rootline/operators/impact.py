"""Impact analysis of applied and proposed updates on the affected subtrees."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rootline.functions.ids import ROOT, is_valid_node_id, coalesce_to_root
from rootline.functions.paths import (
    path_to_node,
    contains_node,
    is_rooted,
    array_length,
    top_ancestor,
)
from rootline.operators.incremental import BatchEffect
from rootline.plans.checkpoints import checkpoint
from rootline.plans.joins import lookup_join, restrict


def moved_subtrees(effect: BatchEffect) -> DataFrame:
    """Return each re-parented node's old and new lineage, with counts of old, new and retained descendants."""
    moved = effect.nodes.where(F.col("old_edge.parent_id") != F.col("parent_id"))
    ancestries = {
        "n_before": F.col("old_parents"),
        "n_after": F.col("parents"),
        "n_carried": F.array_intersect("old_parents", "parents"),
    }
    tagged = [
        F.struct(F.lit(name).alias("measure"), ids.alias("ids"))
        for name, ids in ancestries.items()
    ]
    ancestors = effect.nodes.df.select(F.inline(F.array(*tagged))).select(
        "measure", F.explode("ids").alias("id")
    )
    counts = ancestors.groupBy("id").agg(
        *(F.count_if(F.col("measure") == name).alias(name) for name in ancestries)
    )
    return (
        moved.df.select("id", "old_parents", "parents")
        .join(counts, "id", "left")
        .fillna(0, list(ancestries))
    )


def adopted_orphans(effect: BatchEffect) -> DataFrame:
    """Return ``(id, placeholder_id, parents)`` for each newly declared placeholder and its prior descendants."""
    was_placeholder = F.col("old_parents").isNotNull() & F.col("old_edge").isNull()
    declared = effect.nodes.where(was_placeholder & F.col("last_seq").isNotNull())
    orphans = effect.nodes.df.where(
        F.col("old_parents").isNotNull() & ~is_rooted("old_parents")
    )
    with_placeholder = orphans.select(
        "id", top_ancestor("old_parents", "id").alias("placeholder_id"), "parents"
    )
    return restrict(
        with_placeholder, declared.select(F.col("id").alias("placeholder_id"))
    )


def precheck_moves(nodes: DataFrame, proposed: DataFrame) -> DataFrame:
    """Validate each proposed update independently against the resolved nodes, without applying it.

    Returns ``(seq, child_id, verdict, n_descendants)``. ``verdict`` is the first match among
    ``bad_child``, ``self_parent``, ``repeat``, ``cycle``, ``ok`` (the child would be connected to the root)
    and ``detached``.
    """
    updates = checkpoint(
        proposed.select(
            "seq", "child_id", coalesce_to_root("parent_id").alias("parent_id")
        ).distinct()
    )
    child_ids = updates.select("child_id")
    parent_ids = updates.select("parent_id")

    declared = F.when(F.col("is_self_parent"), F.col("id")).when(
        F.col("last_seq").isNotNull(), F.col("parent_id")
    )
    nodes = checkpoint(nodes.select("id", "parents", declared.alias("stated_id"))).df
    current_edges = restrict(
        nodes.select(F.col("id").alias("child_id"), "stated_id"),
        child_ids,
        may_skew=False,
    )
    # Aggregate before joining so each ancestor is shuffled once per task rather than once per descendant.
    counts = (
        nodes.select(F.explode("parents").alias("child_id"))
        .groupBy("child_id")
        .agg(F.count("*").alias("below"))
    )
    combined = current_edges.unionByName(counts, allowMissingColumns=True).where(
        is_valid_node_id("child_id")
    )
    child_info = combined.groupBy("child_id").agg(
        F.max("stated_id").alias("stated_id"), F.sum("below").alias("below")
    )
    parent_paths = restrict(
        nodes.select(F.col("id").alias("parent_id"), "parents"),
        parent_ids,
        may_skew=False,
    )

    child = F.col("child_id")
    parent = F.col("parent_id")
    verdict = (
        F.when(~is_valid_node_id(child), "bad_child")
        .when(child == parent, "self_parent")
        .when(F.col("stated_id") == parent, "repeat")
        .when(contains_node("parents", child), "cycle")
        .when(
            (parent == ROOT) | (F.col("parents").isNotNull() & is_rooted("parents")),
            "ok",
        )
        .otherwise("detached")
    )
    enriched = lookup_join(updates.df, checkpoint(child_info), ["child_id"])
    enriched = lookup_join(
        enriched, checkpoint(parent_paths), ["parent_id"], skewed_like=updates.df
    )
    n_descendants = F.coalesce("below", F.lit(0)).alias("n_descendants")
    return enriched.select("seq", "child_id", verdict.alias("verdict"), n_descendants)


def move_distances(moves: DataFrame, lineage: DataFrame) -> DataFrame:
    """Return ``n_moves``, the lowest common ancestor and ``hops`` for each pair of old and new parent.

    ``ancestor_id`` and ``hops`` are null for parents in different trees. ``lineage`` only needs rows for the parents.
    """
    parent_cols = ("old_parent_id", "new_parent_id")
    valid_moves = moves.where(
        is_valid_node_id(parent_cols[0]) & is_valid_node_id(parent_cols[1])
    )
    pairs = checkpoint(
        valid_moves.groupBy(*parent_cols).agg(F.count("*").alias("n_moves"))
    )
    parent_ids = pairs.bounding(
        pairs.df.select(F.explode(F.array(*parent_cols)).alias("id"))
    )
    paths = lineage.select("id", path_to_node("parents", "id").alias("chain"))
    # With many pairs, pre-filtering would only duplicate the shuffle in the joins below.
    paths = checkpoint(
        restrict(paths, parent_ids, may_skew=False) if pairs.is_small else paths
    )

    joined = pairs.df
    for join_key, path_col in zip(parent_cols, ("old_chain", "new_chain"), strict=True):
        lookup = paths.select(
            F.col("id").alias(join_key), F.col("chain").alias(path_col)
        )
        joined = lookup_join(joined, lookup, [join_key], "inner", skewed_like=pairs.df)
    joined = joined.withColumn("shared", F.array_intersect("old_chain", "new_chain"))
    hops = (
        array_length("old_chain")
        + array_length("new_chain")
        - 2 * array_length("shared")
    )
    return joined.select(
        *parent_cols,
        "n_moves",
        F.try_element_at("shared", F.lit(-1)).alias("ancestor_id"),
        F.when(array_length("shared") > 0, hops).alias("hops"),
    )
