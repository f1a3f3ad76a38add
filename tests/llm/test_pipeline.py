"""Tests that each pipeline stage processes the previous stage's output and the final stage writes the tokens."""

import corpus_pipeline
from rootline.llm.scratch import stored
from tests.comparison import sort_rows, rows_of
from tests.llm import brute_force
from tests.llm.corpora import benchmark_items


def test_pipeline_applies_every_stage(spark, monkeypatch, odd_corpus):
    stage_dfs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "stored",
        lambda *args: stage_dfs.append(stored(*args)) or stage_dfs[-1],
    )
    tokens = corpus_pipeline.run(spark, odd_corpus)
    docs = corpus_pipeline.read_documents(spark, odd_corpus)
    assert [df.dtypes for df in stage_dfs] == [docs.dtypes] * 4

    raw, filtered, deduplicated, decontaminated, mixed = map(
        rows_of, (docs, *stage_dfs)
    )
    assert set(raw) > set(filtered) > set(deduplicated) > set(decontaminated)
    assert not any(signals[-1] for signals in brute_force.quality_signals(filtered))
    assert len({brute_force.simhash(row[1]) for row in deduplicated}) == len(
        deduplicated
    )
    assert not any(dict(benchmark_items())[9] in row[1] for row in decontaminated)
    n_words = [
        sum(len(brute_force.split_words(row[1])) for row in rows)
        for rows in (decontaminated, mixed)
    ]
    assert abs(n_words[1] - 1.5 * n_words[0]) < 3
    assert sort_rows(row[:4] for row in tokens.collect()) == sort_rows(
        brute_force.token_digests(mixed)
    )


def test_empty_corpus_produces_no_tokens(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
