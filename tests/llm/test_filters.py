"""Tests for per-group quality filtering and benchmark decontamination."""

from random import Random

import numpy as np
import pytest

from rootline.llm import queries, sketches
from rootline.llm.decontamination import (
    remove_benchmark_passages,
    drop_contaminated,
    find_contamination,
)
from rootline.llm.quality import filter_by_quality
from tests.comparison import rows_of
from tests.llm.corpora import benchmark_items, documents, edge_case_rows, generate_text

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def test_merged_sketches_approximate_global_quantiles(spark):
    values = [0.0] * 300 + list(
        map(float, np.random.default_rng(1).lognormal(0, 3, 2_000))
    )
    rows = [("all", n % 7, value) for n, value in enumerate([*values, None])]
    df = spark.createDataFrame(rows, "k STRING, part INT, v DOUBLE")
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    actual = sketches.quantiles(
        sketches.sketch(df, ["k", "part"], "v"), ["k"], **probabilities
    ).first()
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert actual["n"] == len(values)
    assert actual[2:] == pytest.approx(exact, rel=sketches.RELATIVE_ERROR)


@pytest.mark.usefixtures("either_plan")
def test_quality_filter_uses_per_source_thresholds(spark):
    random = Random(1)

    def generate_markup() -> str:
        return " ".join(f"<{word}>" for word in generate_text(random, 60).split())

    rows = [(n, generate_text(random, 60), "en", "news") for n in range(200)]
    rows += [(n, generate_markup(), "en", None) for n in range(200, 240)]
    outliers = [
        (-1, generate_markup(), "en", "news"),
        (-2, generate_markup(), "en", "tiny"),
        (-3, generate_markup(), None, "tiny"),
    ]
    docs = documents(spark, [*rows, rows[0], *outliers, (-4, None, "en", "news")])
    assert rows_of(filter_by_quality(docs)) == rows_of(docs.where("doc_id >= 0"))


def test_quality_verdicts_match_held_out_labels(spark, medium_dir):
    verdicts = queries.quality_verdicts(spark, medium_dir).where("NOT base_failed")
    labelled_df = verdicts.join(
        spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


class TestDecontamination:
    def test_contamination_threshold_and_span_removal(self, spark):
        benchmark = spark.createDataFrame(
            [(1, "Red fox"), (2, "fox jumps")], ITEMS_SCHEMA
        )
        filler = " ".join(f"w{n}" for n in range(38))
        rows = [(1, f"{filler} RED-fox"), (2, f"{filler} red fox too"), (3, None)]
        docs = documents(
            spark, [*rows, rows[1], (None, "«a» red fox jumps. B\nred fox")]
        )
        assert rows_of(drop_contaminated(docs, benchmark)) == rows_of(
            docs.where("doc_id > 1")
        )
        cleaned = rows_of(
            remove_benchmark_passages(docs, benchmark).select("doc_id", "text")
        )
        assert cleaned == [
            (None, "«a» B\n"),
            (1, f"{filler} "),
            *[(2, f"{filler} too")] * 2,
            (3, None),
        ]

    def test_empty_benchmark_removes_nothing(self, spark):
        docs = documents(spark, [(1, "some words"), (2, "")])
        assert rows_of(
            drop_contaminated(docs, spark.createDataFrame([], ITEMS_SCHEMA))
        ) == rows_of(docs)

    def test_multi_pass_broadcast_matches_single_pass(self, spark, request):
        docs = documents(spark, edge_case_rows())
        benchmark = spark.createDataFrame(benchmark_items(), ITEMS_SCHEMA)
        single_pass = rows_of(find_contamination(docs, benchmark).drop("doc"))
        request.getfixturevalue("large_data_plans")
        assert (
            rows_of(find_contamination(docs, benchmark, hashes_per_pass=30).drop("doc"))
            == single_pass
        )
        assert len(single_pass) == len(edge_case_rows())
