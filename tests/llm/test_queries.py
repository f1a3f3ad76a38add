"""Tests that corpus queries match brute-force implementations on edge-case and empty corpora."""

from collections import Counter

import pytest

from rootline.llm import queries
from tests.comparison import assert_matches_sql, sort_rows, rows_of
from tests.llm import brute_force
from tests.llm.corpora import read_rows


@pytest.mark.parametrize(
    ("query", "expected", "further_columns"),
    [
        (queries.personal_data_spans, brute_force.validated_spans, ["spans"]),
        (queries.token_id_files, brute_force.token_digests, []),
        (queries.repeated_passages, brute_force.repeat_digests, []),
        (queries.near_duplicate_groups, brute_force.near_duplicates, []),
        (
            queries.quality_verdicts,
            brute_force.quality_signals,
            ["kept", "broken_rules"],
        ),
    ],
    ids=["personal_data", "token_ids", "repeats", "near_duplicates", "quality"],
)
def test_query_matches_brute_force(spark, corpus, query, expected, further_columns):
    result = query(spark, corpus)
    n_columns = len(result.drop(*further_columns).columns)
    assert sort_rows(row[:n_columns] for row in result.collect()) == sort_rows(
        expected(read_rows(corpus))
    )


def test_benchmark_overlap_matches_reference_sql(spark, corpus, tmp_path):
    # The reference SQL assumes doc_id is unique.
    docs = (
        queries.read_documents(spark, corpus)
        .dropna(subset="doc_id")
        .dropDuplicates(["doc_id"])
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    queries.read_benchmark(spark, corpus).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert_matches_sql(
        queries.benchmark_overlap(spark, str(tmp_path)),
        queries.BENCHMARK_OVERLAP_SQL,
        str(tmp_path),
    )


def test_languages_are_predicted_for_texts_with_letters(spark, corpus):
    rows = read_rows(corpus)
    predictions = queries.language_predictions(spark, corpus).collect()
    expected = [
        (
            row[0],
            brute_force.is_held_out(row[0], 4),
            any(map(str.isalpha, row[1] or "")),
        )
        for row in rows
    ]
    assert sort_rows(
        (*row[:2], row["lang_pred"] != "und") for row in predictions
    ) == sort_rows(expected)
    assert all(0 <= row["score"] <= 1 for row in predictions)
    labels = {
        row[0]: row[2]
        for row in rows
        if row[2] and len(set(brute_force.split_words(row[1]))) >= 20
    }
    is_correct = [
        row.lang_pred == labels[row.doc_id]
        for row in predictions
        if row.held_out and row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.9 * len(is_correct)


def test_language_model_scores(spark, corpus):
    scores = rows_of(queries.language_model_scores(spark, corpus))
    expected = sort_rows(brute_force.unigram_scores(read_rows(corpus)))
    assert [row[:6] for row in scores] == [
        (*row[:5], pytest.approx(row[5], rel=1e-10)) for row in expected
    ]
    assert all(-float("inf") < row[6] < 0 for row in scores)


def test_source_mix_meets_per_source_targets(spark, corpus):
    rows = read_rows(corpus)
    usage = queries.source_mix(spark, corpus).collect()
    assert sort_rows(row[:2] for row in usage) == sort_rows(
        (row[0], len(brute_force.split_words(row[1]))) for row in rows
    )
    targets = brute_force.compute_mix_targets(rows)
    usage_by_source = Counter()
    for row in usage:
        assert (row["source_size"], row["target"]) == pytest.approx(
            targets[row["source"]]
        )
        assert 0 <= row["taken"] <= 2 * row["size"]
        usage_by_source[row["source"]] += row["taken"]
    assert all(
        abs(usage_by_source[source] - target) <= 0.5
        for source, (_, target) in targets.items()
    )
