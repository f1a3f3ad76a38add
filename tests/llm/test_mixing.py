"""Tests that source mixing meets targets in whole blocks, distributes sources across shards, and is deterministic."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rootline.llm import documents as helpers
from rootline.llm import mixing
from rootline.llm.mixing import (
    MixConfig,
    draw_counts,
    permute_indexes,
    plan_mix,
    source_targets,
)
from rootline.llm.queries import rotating_weights
from rootline.plans import settings
from tests.comparison import rows_of
from tests.conftest import session_settings
from tests.llm.corpora import documents

WEIGHTS = {"a": 1, "b": 2, None: 5}
RECIPE = MixConfig(scale=1.1, block_words=16, shard_blocks=50)


def owner(word):
    return int(word.partition(":")[0])


@pytest.fixture(scope="module")
def docs(spark):
    """Build a corpus in which each word encodes its document id and position."""
    random = Random(1)
    sources = ["a"] * 6 + ["b"] * 3 + [None, "unwanted"]
    texts = [
        " ".join(f"{n}:{position}" for position in range(random.randint(0, 70)))
        for n in range(240)
    ]
    rows = [(n, text, "en", sources[n % len(sources)]) for n, text in enumerate(texts)]
    return documents(spark, rows + rows[:3])


@pytest.mark.parametrize(
    "scale, expected",
    [
        (1.0, [(10, 1, 20), (50, 0, 0), (100, 1, 200), (1_000, 1, 940)]),
        (5.0, [(0, 1, 0), (10, 1, 20)]),
    ],
)
def test_targets_are_capped_and_excess_is_redistributed(spark, scale, expected):
    sources = spark.createDataFrame(
        [row[:2] for row in expected], "source_size BIGINT, weight INT"
    )
    assert rows_of(source_targets(sources, scale, 2)) == expected


def test_weights_accept_dataframe_or_column_and_reject_negatives(spark):
    docs = documents(
        spark, [(1, "word " * 100, "en", "a"), (2, "word " * 400, "en", None)]
    )
    weights_df = spark.createDataFrame(
        [("a", 1), (None, 1), (None, 1), ("absent", 9)], "source STRING, weight INT"
    )
    for weights in (weights_df, F.sqrt("source_size")):
        sources = plan_mix(docs, weights, MixConfig(scale=0.6)).sources.df
        assert dict(sources.select("source", "target").collect()) == {
            "a": 100,
            None: 200,
        }
    with pytest.raises(ValueError, match="negative"):
        plan_mix(docs, {"a": -1})


def test_skewed_high_cardinality_sources_meet_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_DRAWS_AT_ONCE", 100)
    source_expr = "if(id % 3 = 0, NULL, concat('site-', id)) AS source"
    docs = spark.range(36_000).selectExpr(
        "id AS doc_id", "repeat('word ', int(id % 23)) AS text", source_expr
    )
    with session_settings(spark, {settings.BROADCAST_BYTES: "-1"}):
        mix = plan_mix(
            docs,
            rotating_weights(),
            MixConfig(scale=1.5, block_words=8, shard_blocks=100),
        )
        usage = (
            mix.usage()
            .groupBy("source", "source_size", "target")
            .sum("taken")
            .collect()
        )

    # Every site reaches its cap, so the remainder is allocated to the null source.
    sizes = {name: size for name, size, _, _ in usage}
    expected = {name: 2 * size for name, size in sizes.items() if name}
    expected[None] = 1.5 * sum(sizes.values()) - sum(expected.values())
    assert len(expected) == 24_001
    assert all(
        (target, n_words) == (expected[name], round(expected[name]))
        for name, _, target, n_words in usage
    )
    names = [name for _, name in rows_of(mix.sources.df.select("source_no", "source"))]
    assert names == [*sorted(filter(None, sizes)), None]

    slots = rows_of(mix.slots.select("shard", "slot", "source_no"))
    assert [slot[:2] for slot in slots] == [divmod(n, 100) for n in range(len(slots))]
    is_hot = np.array([names[slot[2]] is None for slot in slots])
    assert [part.mean() for part in np.array_split(is_hot, 8)] == pytest.approx(
        [is_hot.mean()] * 8, rel=0.1
    )


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 64, 65, 10_000])
def test_each_key_produces_valid_permutation(size):
    permutations = [
        permute_indexes(np.arange(size), np.full(size, size), np.full(size, key))
        for key in (1, 2)
    ]
    assert all(sorted(permutation) == list(range(size)) for permutation in permutations)
    assert size < 64 or (permutations[0] == permutations[1]).mean() < 0.1


def test_shard_counts_have_multinomial_variance_and_meet_quotas():
    quotas = np.array([10_000, 30_000, 0])
    counts = np.array(list(draw_counts(quotas, [100] * 400, np.random.default_rng(1))))
    assert list(counts.sum(axis=0)) == list(quotas) and set(counts.sum(axis=1)) == {100}
    assert counts[:, 0].var() == pytest.approx(100 * 0.25 * 0.75, rel=0.3)


def test_word_counts_match_across_blocks_documents_and_usage(docs):
    mix = plan_mix(docs, WEIGHTS, RECIPE)
    blocks = rows_of(mix.blocks(docs))
    mixed_df = mix.documents(docs)
    assert [block[:2] for block in blocks] == [
        divmod(n, RECIPE.shard_blocks) for n in range(len(blocks))
    ]
    assert {source for shard, _, source, _ in blocks if shard == 0} == set(WEIGHTS)
    assert sum(len(block[3]) != RECIPE.block_words for block in blocks) <= 2 * len(
        WEIGHTS
    )

    word_counts = Counter(word for block in blocks for word in block[3])
    doc_counts = Counter(row["doc_id"] for row in docs.collect())
    assert max(n / doc_counts[owner(word)] for word, n in word_counts.items()) == 2
    assert mixed_df.dtypes == docs.dtypes
    texts = mixed_df.select("text", "n_chars").collect()
    assert Counter(word for text, _ in texts for word in text.split()) == word_counts
    assert all(len(text) == n_chars for text, n_chars in texts)
    usage_by_doc = dict(mix.usage().groupBy("doc_id").sum("taken").collect())
    assert Counter(usage_by_doc) == Counter(map(owner, word_counts.elements()))


def test_duplicate_rows_are_counted_individually(spark, monkeypatch):
    monkeypatch.setattr(helpers, "_COPIES_AT_ONCE", 7)
    docs = documents(
        spark, [(1, "one two three", "en", "a")] * 100 + [(2, "word " * 300, "en", "b")]
    )
    usage = (
        plan_mix(docs, {"a": 3, "b": 1}, MixConfig(block_words=16))
        .usage()
        .where("source = 'a'")
        .collect()
    )
    assert [(row["source_size"], row["target"]) for row in usage] == [(300, 450)] * 100
    assert sum(row["taken"] for row in usage) == 450
    assert all(3 <= row["taken"] <= 6 for row in usage)


def test_mix_is_independent_of_partitioning(spark, docs):
    def collect_pieces(corpus):
        return rows_of(
            plan_mix(corpus, WEIGHTS, RECIPE)
            .pieces()
            .select("doc.doc_id", "*")
            .drop("doc")
        )

    expected = collect_pieces(docs)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "19"}):
        assert collect_pieces(docs.repartition(5)) == expected
