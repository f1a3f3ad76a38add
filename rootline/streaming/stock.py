"""Maintain live stock totals per category from streams of stock updates and edge updates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rootline import schemas
from rootline.functions.ids import is_valid_node_id
from rootline.functions.paths import path_to_node, top_level_lineage
from rootline.jobs.maintenance import LINEAGE, QUARANTINE, StoredHierarchy
from rootline.operators.versions import VersionedRows
from rootline.plans.checkpoints import SizedDataFrame, checkpoint, read_once
from rootline.plans.pruning import fetch
from rootline.sinks.store import Changes, Store, Table
from rootline.streaming.runner import commit_batches

PROCESSED_UPDATES = Table("booked", "update_id BIGINT", sorted_by="update_id")
REJECTED_STOCK_UPDATES = Table("refused_stock", schemas.STOCK_UPDATES)
BALANCES = Table(
    "balances", "id STRING, n_updates BIGINT, balance BIGINT", keys=("id",)
)
TOTALS = Table(
    "totals",
    "id STRING, n_updates BIGINT, on_hand BIGINT, n_in_stock BIGINT",
    keys=("id",),
    alive="n_updates > 0",
)


def total_category_stock(
    edge_log: DataFrame,
    stock_updates: DataFrame,
    output: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a stock rollup of each node's subtree in `totals`, reassigning stock when a subtree moves.

    Edge updates must arrive in order; stock updates may arrive in any order, even before their node exists.
    One query consumes both streams, so the totals are always consistent with the stored hierarchy. Updates
    with null or reserved node IDs go to `quarantine` and `refused_stock`.
    """
    store = Store(edge_log.sparkSession, output)
    hierarchy = StoredHierarchy(store)

    def process_batch(batch_df: DataFrame) -> Changes:
        # Filters are not pushed down to a micro-batch's sources, so each pass would fully scan both streams.
        with read_once(
            batch_df.select("seq", "child_id", "parent_id", *stock_updates.columns)
        ) as updates_df:
            stock_batch = checkpoint(
                updates_df.where("update_id IS NOT NULL").select(stock_updates.columns)
            )
            effect, changes = hierarchy.preview(updates_df.where("seq IS NOT NULL"))
            quarantined_df = checkpoint(changes[QUARANTINE]).df
        new_updates = checkpoint(
            store.unlogged(PROCESSED_UPDATES, stock_batch, ["update_id"])
        )
        lineage_changes = effect.nodes.bounding(effect.lineage_changes())
        nodes = _get_old_and_new_states(
            store, lineage_changes, new_updates.where(is_valid_node_id("node_id"))
        )
        return {
            **changes,
            QUARANTINE: quarantined_df,
            PROCESSED_UPDATES: new_updates.df.select("update_id"),
            REJECTED_STOCK_UPDATES: new_updates.df.where(~is_valid_node_id("node_id")),
            BALANCES: nodes.df.where("after.n_updates > before.n_updates")
            .select("id", "after.*")
            .drop("parents"),
            TOTALS: store.versions(TOTALS).increased_by(_shifts(nodes.df)),
        }

    combined_stream = edge_log.unionByName(stock_updates, allowMissingColumns=True)
    return commit_batches(
        combined_stream, store, process_batch, checkpoint_dir, interval
    )


def _get_old_and_new_states(
    store: Store, lineage_changes: SizedDataFrame, updates: SizedDataFrame
) -> SizedDataFrame:
    """Return old and new ``(parents, n_updates, balance)`` for stocked nodes whose stock or lineage changed."""
    deltas = updates.select(
        F.col("node_id").alias("id"),
        F.lit(1).alias("n"),
        F.col("quantity").alias("units"),
    )
    balances = store.versions(BALANCES).covering(
        deltas.select("id").union(lineage_changes.select("id"))
    )
    by_node = deltas.df.unionByName(balances, allowMissingColumns=True).groupBy("id")
    node_stock = by_node.agg(
        *(F.sum(name).alias(name) for name in ("n", "units", "n_updates", "balance"))
    ).fillna(0)
    paths = _get_old_and_new_paths(store, lineage_changes.df, deltas.select("id"))
    nodes = node_stock.join(paths.hint("merge"), "id", "left").where(
        "n > 0 OR new_parents IS NOT NULL"
    )
    nodes = nodes.withColumn("parents", F.coalesce("parents", top_level_lineage()))
    before = "parents, n_updates, balance"
    after = "coalesce(new_parents, parents) AS parents, n_updates + n AS n_updates, balance + units AS balance"
    return checkpoint(
        nodes.selectExpr(
            "id", f"struct({before}) AS before", f"struct({after}) AS after"
        )
    )


def _get_old_and_new_paths(
    store: Store, lineage_changes: DataFrame, node_ids: SizedDataFrame
) -> DataFrame:
    """Return the old ``parents`` of requested and changed nodes, plus ``new_parents`` for the changed ones."""
    stored_df = fetch(store.versions(LINEAGE).rows, node_ids)
    changed_df = lineage_changes.selectExpr(
        "id", "old_parents AS parents", "parents AS new_parents"
    )
    latest_df = changed_df.withColumn("batch_id", F.lit(store.next_batch_id()))
    return VersionedRows(
        stored_df.unionByName(latest_df, allowMissingColumns=True), LINEAGE.keys
    ).latest()


def _shifts(nodes: DataFrame) -> SizedDataFrame:
    """Compute rollup deltas: subtract each node's old stock along its old path and add its new stock along the new."""
    states = nodes.selectExpr(
        "id", "stack(2, -1, before, 1, after) AS (sign, state)"
    ).select("id", "sign", "state.*")
    contributions = states.where("n_updates > 0").withColumn(
        "id", F.explode(path_to_node("parents", "id"))
    )

    def signed_sum(value_expr: str) -> Column:
        return F.expr(f"sum(sign * {value_expr})")

    deltas = contributions.groupBy("id").agg(
        signed_sum("n_updates").alias("n_updates"),
        signed_sum("balance").alias("on_hand"),
        signed_sum("int(balance > 0)").alias("n_in_stock"),
    )
    return checkpoint(deltas.where("n_updates != 0 OR on_hand != 0 OR n_in_stock != 0"))
