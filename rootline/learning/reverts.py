"""Predict which moves will be reverted, so they can be reviewed before they rewrite a subtree."""

from dataclasses import dataclass
from datetime import datetime
from itertools import islice

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rootline import schemas
from rootline.functions.clock import seconds_between, utc_hour
from rootline.functions.ids import ROOT, UNDEFINED
from rootline.operators.activity import previous_parent
from rootline.operators.changelog import EdgeHistory, first_seq_sent_from
from rootline.operators.orphans import awaited_parents, is_undeclared_at
from rootline.plans.checkpoints import checkpoint
from rootline.plans.joins import lookup_join
from rootline.sinks.releases import Release, latest_release, publish
from rootline.sources.logs import read_log


@dataclass(frozen=True)
class Feature:
    """A categorical feature known at move time, defined by SQL returning an index from 0 to ``n_values - 1``."""

    name: str
    sql: str
    n_values: int


FEATURES = (
    Feature(
        "target",
        f"CASE new_parent_id WHEN '{ROOT}' THEN 2 WHEN '{UNDEFINED}' THEN 3 ELSE int(is_unknown) END",
        4,
    ),
    Feature("origin", f"int(old_parent_id IN ('{ROOT}', '{UNDEFINED}'))", 2),
    Feature("is_itself_a_revert", "int(is_revert)", 2),
    Feature("quarter_of_day", "hour DIV 6", 4),
    Feature(
        "rest_digits", "least(floor(log10(greatest(rest_seconds, 1000))), 7) - 3", 5
    ),
    Feature("move_count_bits", "least(floor(log2(n_moves)), 5)", 6),
    Feature("earlier_reverts", "least(n_reverts - int(is_revert), 3)", 4),
)


def build_move_examples(history: EdgeHistory) -> DataFrame:
    """Return one row per move of an existing node, with its features, ``is_reverted`` and ``next_seq``.

    Features use no future log entries. The label is derived from the child's next move, at ``next_seq``.
    """
    child_window = history.by_child
    moves = history.moves().withColumn("left_id", previous_parent())
    moves = child_window.previous(moves, left_before="left_id", moved_before="sent_at")
    moves = moves.withColumn(
        "is_revert", F.col("left_before").eqNullSafe(F.col("new_parent_id"))
    )
    moves = child_window.running_total(moves, "n_moves", F.lit(1))
    moves = child_window.running_total(
        moves, "n_reverts", F.col("is_revert").cast("int")
    )
    moves = child_window.following(
        moves, next_seq="seq", next_parent_id="new_parent_id"
    ).where(~F.col("is_first"))

    forward_refs = awaited_parents(history.updates).selectExpr(
        "id AS new_parent_id", "named_seq", "declared_seq"
    )
    parent_keys = history.updates.selectExpr("parent_id AS new_parent_id")
    enriched = lookup_join(
        moves, checkpoint(forward_refs), ["new_parent_id"], skewed_like=parent_keys
    ).withColumns(
        {
            "is_unknown": F.col("named_seq").isNotNull() & is_undeclared_at("seq"),
            "hour": utc_hour("sent_at"),
            "rest_seconds": seconds_between("moved_before", "sent_at"),
            "is_reverted": F.col("next_parent_id").eqNullSafe(F.col("old_parent_id")),
        }
    )
    feature_exprs = [f"int({feature.sql}) AS {feature.name}" for feature in FEATURES]
    return enriched.selectExpr(
        "seq", "child_id", *feature_exprs, "is_reverted", "next_seq"
    )


def train(examples: DataFrame, cutoff_seq: int | None) -> LogisticRegressionModel:
    """Fit a logistic regression using only the examples and labels known before ``cutoff_seq``, if given.

    Examples are aggregated into counts per feature combination. ``FEATURES`` allows about 15,000 combinations
    regardless of log size, so the fit is cheap. Sorting them makes it deterministic.
    """
    feature_cols = [feature.name for feature in FEATURES]
    label = F.col("is_reverted")
    if cutoff_seq is not None:
        examples = examples.where(F.col("seq") < cutoff_seq)
        label &= F.col("next_seq") < cutoff_seq
    # Add one example with null features per label, so the fit is defined even with few or no reverts.
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double").alias("label")
    )
    labelled = examples.select(
        *feature_cols, label.cast("double").alias("label")
    ).unionByName(prior, allowMissingColumns=True)
    counts = (
        labelled.groupBy(*feature_cols, "label")
        .count()
        .repartition(1)
        .sortWithinPartitions(*feature_cols, "label")
    )
    estimator = LogisticRegression(weightCol="count", regParam=0.01, tol=1e-4)
    return estimator.fit(checkpoint(counts).df.withColumn("features", _one_hot()))


def score(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Return ``(seq, child_id, is_reverted, risk)``, where ``risk`` is the predicted revert probability.

    All features are categorical, so scoring takes one weight lookup per feature and needs no feature vectors.
    """
    weights = iter(model.coefficients.toArray().tolist())
    log_odds = F.lit(model.intercept)
    for feature in FEATURES:
        log_odds += F.get(F.lit(list(islice(weights, feature.n_values))), feature.name)
    return examples.select(
        "seq", "child_id", "is_reverted", (1 / (1 + F.exp(-log_odds))).alias("risk")
    )


def train_revert_model(
    spark: SparkSession, source: str, output: str, cut_at: datetime
) -> Release:
    """Train a `model` on the log before a cutoff time and write `risks` for the moves from the cutoff onward."""
    examples, cutoff_seq = _load_examples_and_cutoff(spark, source, cut_at)
    examples = checkpoint(examples).df
    model = train(examples, cutoff_seq)
    return publish(
        spark,
        output,
        {
            "model": model.save,
            "risks": score(model, _filter_from_cutoff(examples, cutoff_seq)),
        },
    )


def score_moves(
    spark: SparkSession, source: str, trained: str, output: str, cut_at: datetime
) -> Release:
    """Load the model from a training run's output and write `risks` for the moves from a cutoff time onward."""
    model = LogisticRegressionModel.load(latest_release(spark, trained).path("model"))
    return publish(
        spark,
        output,
        {
            "risks": score(
                model,
                _filter_from_cutoff(*_load_examples_and_cutoff(spark, source, cut_at)),
            )
        },
    )


def _load_examples_and_cutoff(
    spark: SparkSession, source: str, cut_at: datetime
) -> tuple[DataFrame, int | None]:
    edge_log = read_log(spark, source, schemas.EDGE_LOG)
    return build_move_examples(EdgeHistory.of(edge_log)), first_seq_sent_from(
        edge_log, cut_at
    )


def _filter_from_cutoff(examples: DataFrame, cutoff_seq: int | None) -> DataFrame:
    return examples.where(
        F.lit(False) if cutoff_seq is None else F.col("seq") >= cutoff_seq
    )


def _one_hot() -> Column:
    indicators = [
        f"double({feature.name} <=> {value})"
        for feature in FEATURES
        for value in range(feature.n_values)
    ]
    return array_to_vector(F.expr(f"array({', '.join(indicators)})"))
