"""Roll back a bad load by generating compensating updates for an append-only log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rootline import schemas
from rootline.functions.ids import coalesce_to_undefined
from rootline.functions.paths import direct_parent, array_length
from rootline.operators.changelog import latest_by_key, normalize, split_at
from rootline.operators.lineage import resolve_lineage
from rootline.plans.checkpoints import checkpoint
from rootline.plans.joins import lookup_join
from rootline.plans.ordering import KeyedWindow, with_global_running_total
from rootline.sinks.releases import Release, publish
from rootline.sources.logs import read_log


def roll_back(
    spark: SparkSession, source: str, output: str, back_to: datetime
) -> Release:
    """Write an `edge_log` that, when appended to the source log, restores every lineage as of a timestamp.

    Each row also includes its ``step`` and the ``current_parent_id`` it replaces. Nodes added after the
    timestamp keep their parents. The combined log is resolved to validate the result before publishing.
    """
    log = read_log(spark, source, schemas.EDGE_LOG)
    target_lineage = checkpoint(resolve_lineage(split_at(log, back_to)[0])).df
    last_seq = log.agg(F.max("seq")).first()[0] or 0
    log_columns = {"seq": F.col("step") + last_seq, "sent_at": F.current_timestamp()}
    updates = checkpoint(
        plan_rollback_steps(target_lineage, log).withColumns(log_columns)
    ).df

    restored_lineage = resolve_lineage(log.unionByName(updates.select(log.columns)))
    if mismatch := target_lineage.join(
        restored_lineage, ["id", "parents"], "left_anti"
    ).first():
        raise RuntimeError(
            f"The rollback would not restore the lineage of {mismatch['id']!r}"
        )
    return publish(spark, output, {"edge_log": updates.orderBy("step")})


def plan_rollback_steps(lineage: DataFrame, edge_log: DataFrame) -> DataFrame:
    """Return the moves that restore ``lineage``, numbered in order of increasing depth.

    Each node moves only after its target parent's lineage is restored, so no step can create a cycle.
    """
    current_edges = latest_by_key(
        normalize(edge_log).select("seq", "child_id", "parent_id"), ["child_id"]
    )
    target_edges = lineage.select(
        F.col("id").alias("child_id"),
        direct_parent("parents").alias("parent_id"),
        array_length("parents").alias("depth"),
    )
    joined = target_edges.join(
        current_edges.selectExpr("child_id", "parent_id AS current_parent_id"),
        "child_id",
        "left",
    )
    joined = joined.withColumn(
        "current_parent_id", coalesce_to_undefined("current_parent_id")
    )
    moves = checkpoint(joined.where("parent_id != current_parent_id"))

    depth_counts = checkpoint(moves.df.groupBy("depth").agg(F.count("*").alias("n"))).df
    cumulative_counts = checkpoint(
        with_global_running_total(depth_counts, "depth", "through", F.col("n"))
    )
    ranked = KeyedWindow.of(moves, "depth", "child_id").running_total(
        moves.df, "rank", F.lit(1)
    )
    numbered = lookup_join(ranked, cumulative_counts, ["depth"], skewed_like=moves.df)
    return numbered.selectExpr(
        "child_id", "through - n + rank AS step", "current_parent_id", "parent_id"
    )
