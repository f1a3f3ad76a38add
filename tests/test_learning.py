"""Test that the models are accurate on held-out edits, reproducible, and free of leakage from future data."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from rootline import schemas
from rootline.learning import reverts
from rootline.queries import activity
from rootline.queries.dataset import table, table_path
from rootline.queries.shared_sql import WITH_HISTORY
from tests.comparison import assert_matches_sql, rows_of

REVERT_LABELS_SQL = f"""{WITH_HISTORY}
SELECT seq, child_id,
       coalesce(lead(new_parent_id) OVER (PARTITION BY child_id ORDER BY seq) = old_parent_id, false) AS is_reverted
FROM moves
QUALIFY row_no > 1 AND seq >= (SELECT min(seq) FROM edge_log WHERE sent_at >= TIMESTAMPTZ '{activity.SCORED_FROM}')"""


class TestRevertRisk:
    @pytest.fixture(scope="class")
    @staticmethod
    def trained(spark, medium_dir, tmp_path_factory):
        output = str(tmp_path_factory.mktemp("trained"))
        release = reverts.train_revert_model(
            spark, table_path(medium_dir, "edge_log"), output, activity.SCORED_FROM
        )
        return output, release.read("risks")

    def test_held_out_auc_exceeds_threshold(self, trained, medium_dir):
        _, risks = trained
        assert_matches_sql(risks.drop("risk"), REVERT_LABELS_SQL, medium_dir)
        labelled = risks.withColumn("label", F.col("is_reverted").cast("double"))
        assert (
            BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled)
            > 0.7
        )

    def test_future_rows_do_not_affect_risk_scores(
        self, spark, trained, medium_dir, tmp_path
    ):
        risks = rows_of(trained[1].select("seq", "risk"))
        early_risks = risks[: len(risks) // 3]
        truncated_log = table(spark, medium_dir, "edge_log").where(
            F.col("seq") <= early_risks[-1][0]
        )
        truncated_log.repartition(3).write.parquet(
            table_path(str(tmp_path), "edge_log")
        )
        assert (
            rows_of(
                activity.move_revert_risk(spark, str(tmp_path)).select("seq", "risk")
            )
            == early_risks
        )

    def test_saved_model_reproduces_scores(self, spark, trained, medium_dir, tmp_path):
        output, risks = trained
        source = table_path(medium_dir, "edge_log")
        scored = reverts.score_moves(
            spark, source, output, str(tmp_path), activity.SCORED_FROM
        )
        assert rows_of(scored.read("risks")) == rows_of(risks)

    @pytest.mark.usefixtures("large_data_plans")
    @pytest.mark.parametrize("tables", ["messy_dir", "empty_dir"])
    def test_scores_messy_and_empty_logs(self, spark, request, tables):
        data_dir = request.getfixturevalue(tables)
        risks = activity.move_revert_risk(spark, data_dir)
        assert_matches_sql(
            risks.where("risk BETWEEN 0 AND 1").drop("risk"),
            REVERT_LABELS_SQL,
            data_dir,
        )
