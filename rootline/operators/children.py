"""Parent-to-child views of the hierarchy: add/remove deltas and per-parent child sets."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rootline.functions.ids import ROOT, coalesce_to_root, coalesce_to_undefined
from rootline.functions.paths import top_level_lineage
from rootline.operators.changelog import is_move
from rootline.plans.checkpoints import SizedDataFrame, checkpoint
from rootline.plans.joins import lookup_join
from rootline.plans.ordering import KeyedWindow
from rootline.plans.skew import find_hot_keys

PAGE_SIZE = 100_000


def with_default_parents(moves: DataFrame) -> DataFrame:
    """Fill null parents in published moves: ``__undefined__`` for the old parent, ``__root__`` for the new one."""
    return moves.withColumns(
        {
            "old_parent_id": coalesce_to_undefined("old_parent_id"),
            "new_parent_id": coalesce_to_root("new_parent_id"),
        }
    )


def child_deltas(moves: DataFrame) -> DataFrame:
    """Expand each move into a remove delta for its old parent and an add delta for its new parent."""
    remove = F.struct(
        F.col("old_parent_id").alias("parent_id"), F.lit(False).alias("is_add")
    )
    add = F.struct(
        F.col("new_parent_id").alias("parent_id"), F.lit(True).alias("is_add")
    )
    deltas = (
        with_default_parents(moves)
        .where(is_move())
        .select("seq", "child_id", F.inline(F.array(remove, add)))
    )
    return deltas.select("seq", "parent_id", "child_id", "is_add")


def root_lineage(deltas: DataFrame) -> DataFrame:
    """Emit a ``(seq, id, parents)`` row with an empty lineage each time a node is added at the top level."""
    added = deltas.where((F.col("parent_id") == ROOT) & F.col("is_add"))
    return (
        added.select("seq", F.col("child_id").alias("id"))
        .distinct()
        .withColumn("parents", top_level_lineage())
    )


def memberships(deltas: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest delta per parent-child pair, plus any ``aggregates``. ``is_add`` marks current members."""
    return deltas.groupBy("parent_id", "child_id").agg(
        F.max("seq").alias("seq"),
        F.max_by("is_add", "seq").alias("is_add"),
        *aggregates,
    )


def paginate_child_sets(pairs: SizedDataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Collect memberships into sorted arrays, as ``(parent_id, page, children)``.

    A set of up to ``page_size`` children, including an empty set, becomes page 0 of its parent. Larger sets
    span multiple pages built by separate tasks, so no set is too large to store. Only the children of
    multi-page sets need to be ranked.
    """
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    sizes = pairs.df.groupBy("parent_id").agg(
        F.sum(F.col("is_add").cast("bigint")).alias("n")
    )
    empty_or_wide = checkpoint(
        sizes.where(f"n = 0 OR n > {page_size}"), n_wide="count_if(n > 0)"
    )
    pages = empty_or_wide.df.where("n = 0").selectExpr(
        "parent_id", "0L AS page", "CAST(array() AS ARRAY<STRING>) AS children"
    )
    members = pairs.df.where("is_add").select("parent_id", "child_id")
    if empty_or_wide.metrics["n_wide"]:
        # Wrap the join key in a struct to make the join null-safe.
        join_key = F.struct("parent_id").alias("family")
        wide_keys = checkpoint(empty_or_wide.df.where("n > 0").select(join_key))
        keyed = members.select("*", join_key)
        wide_rows = checkpoint(
            lookup_join(keyed, wide_keys, ["family"], "left_semi").drop("family")
        )
        ranked = KeyedWindow.of(wide_rows, "parent_id", "child_id").running_total(
            wide_rows.df, "rank", F.lit(1)
        )
        by_page = ranked.groupBy(
            "parent_id", F.expr(f"(rank - 1) DIV {page_size}").alias("page")
        )
        pages = pages.unionByName(by_page.agg(_sorted_children()))
        members = lookup_join(keyed, wide_keys, ["family"], "left_anti")
    single_page_sets = (
        members.repartition("parent_id").groupBy("parent_id").agg(_sorted_children())
    )
    return single_page_sets.selectExpr(
        "parent_id", "0L AS page", "children"
    ).unionByName(pages)


def _sorted_children() -> Column:
    return F.sort_array(F.collect_list("child_id")).alias("children")


def concat_pages(pages: DataFrame, page_text: Column) -> DataFrame:
    """Concatenate each parent's pages into one string, as ``(parent_id, children, n_children)``.

    Spark limits the string to 2 GB. ``page_text`` serializes each page before the shuffle, so the single
    task per parent only has to join the pages with commas.
    """
    serialized = pages.select(
        "parent_id", "page", page_text.alias("text"), F.size("children").alias("n")
    )
    return serialized.groupBy("parent_id").agg(
        F.expr("listagg(text, ',') WITHIN GROUP (ORDER BY page) AS children"),
        F.sum("n").alias("n_children"),
    )


def versions_by_parent(child_set_log: DataFrame) -> KeyedWindow:
    """Build a window over each parent's versions. Hot keys are detected by child count, not version count."""
    hot_keys = find_hot_keys(
        child_set_log.select("parent_id", F.explode_outer("children")), ["parent_id"]
    )
    if hot_keys:
        hot_keys = replace(
            hot_keys, rows=child_set_log.where(hot_keys.match(["parent_id"])).count()
        )
    return KeyedWindow.of(child_set_log, "parent_id", "seq", hot_keys)


def child_set_diffs(child_set_log: DataFrame) -> DataFrame:
    """Derive add and remove deltas by diffing each published child set against its previous version."""
    with_previous = versions_by_parent(child_set_log).previous(
        child_set_log, earlier="children"
    )
    previous_children = F.coalesce("earlier", F.array().cast("array<string>"))
    added = F.struct(
        F.lit(True).alias("is_add"),
        F.array_except("children", previous_children).alias("ids"),
    )
    removed = F.struct(
        F.lit(False).alias("is_add"),
        F.array_except(previous_children, "children").alias("ids"),
    )
    diffs = with_previous.select("seq", "parent_id", F.inline(F.array(added, removed)))
    return diffs.select(
        "seq", "parent_id", F.explode("ids").alias("child_id"), "is_add"
    )
