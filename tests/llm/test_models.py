"""Tests that language models are normalized, match reference implementations, and generalize to held-out text."""

from collections import Counter
from dataclasses import replace
from math import log2
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rootline.llm import batches, context_mixing, queries, shards
from rootline.llm.context_mixing import (
    AdaptationConfig,
    score_texts,
    train_context_model,
)
from rootline.llm.language import identify_languages, train_language_models
from rootline.llm.numbering import KeyIndexer
from rootline.llm.unigrams import unigram_scores
from tests.comparison import sort_rows, rows_of
from tests.conftest import session_settings
from tests.llm import brute_force
from tests.llm.corpora import SYLLABLES, documents, edge_case_rows, generate_text


@pytest.fixture(scope="module")
def labelled():
    random = Random(1)
    return [
        (n, generate_text(random, n % 7 * 30, lang), lang, "web")
        for n, lang in enumerate(list(SYLLABLES) * 9)
    ]


class TestLanguages:
    @pytest.mark.parametrize("order", [0, 3, 6])
    def test_code_lengths_match_brute_force(self, spark, monkeypatch, labelled, order):
        monkeypatch.setattr(batches, "_GRAMS_AT_ONCE", 501)
        models = train_language_models(documents(spark, labelled), order)
        texts = [
            "",
            "t",
            "th",
            "zzz 語",
            *(generate_text(Random(2), 90, lang) for lang in SYLLABLES),
            "e",
        ]
        for bits, lang in zip(
            models.code_lengths(pa.array(texts)).T, models.trees, strict=True
        ):
            training = [row[1].encode() for row in labelled if row[2] == lang]
            assert list(bits) == pytest.approx(
                [brute_force.ppm_bits(training, text.encode(), order) for text in texts]
            )

    def test_pruned_trees_respect_max_nodes_and_identify_languages(
        self, spark, labelled
    ):
        models = train_language_models(documents(spark, labelled), max_nodes=300)
        assert sum(len(tree.grams) for tree in models.trees.values()) == 300
        held_out = pa.array(
            [generate_text(Random(3), 40, lang) for lang in models.trees]
        )
        assert list(models.code_lengths(held_out).argmin(axis=1)) == [0, 1, 2]

    def test_multi_pass_predictions_match_single_pass(self, spark, labelled):
        relabelled = [
            (n, text, "twin", source)
            for n, text, lang, source in labelled
            if lang == "en"
        ]
        models = train_language_models(documents(spark, labelled + relabelled))
        null_id_rows = [
            (None, text, None, None) for text in (None, "12", "e", "e", "a")
        ]
        docs = documents(spark, [*labelled, *labelled[:5], *null_id_rows])
        expected = rows_of(identify_languages(docs, models))
        for nodes_per_pass in (300, 2 * max(models.trees.sizes.values())):
            predictions = rows_of(identify_languages(docs, models, nodes_per_pass))
            assert predictions == [
                (*row[:2], pytest.approx(row[2], rel=1e-12), row[3]) for row in expected
            ]

    def test_handles_ties_and_empty_training_set(self, spark):
        docs = documents(spark, [(1, "same", "b", None), (2, "same", "a", None)])
        for training_df, expected in (
            (docs, ("a", 0.5)),
            (docs.where("false"), ("und", 0.0)),
        ):
            predictions = identify_languages(docs, train_language_models(training_df))
            assert rows_of(predictions.select("lang_pred", "score")) == [expected] * 2

    def test_held_out_accuracy(self, spark, medium_dir):
        predictions = queries.language_predictions(spark, medium_dir).where("held_out")
        labelled_df = predictions.join(
            queries.read_documents(spark, medium_dir), "doc_id"
        )
        assert labelled_df.selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.97


class TestContextMixing:
    @pytest.fixture(scope="class")
    @staticmethod
    def model(spark):
        return train_context_model(
            documents(spark, [(n, generate_text(Random(n), 400)) for n in range(50)]),
            table_bits=17,
        )

    @pytest.mark.parametrize("n_before", [0, 3, 128, 300])
    def test_next_byte_probabilities_sum_to_one(self, model, n_before):
        prefix = generate_text(Random(99), 100).encode()[:n_before]
        *extended_bits, prefix_bits = model.bits(
            [*(prefix + bytes([byte]) for byte in range(256)), prefix]
        )
        assert np.exp2(prefix_bits - np.array(extended_bits)).sum() == pytest.approx(
            1, abs=1e-3
        )

    def test_held_out_text_costs_fewer_bits_than_unigram_entropy_and_shuffled_text(
        self, model
    ):
        text = generate_text(Random(99), 500).encode()
        entropy = -sum(log2(text.count(byte) / len(text)) for byte in text)
        bits, shuffled_bits = model.bits(
            [text, bytes(Random(1).sample(text, len(text)))]
        )
        assert bits < 0.7 * entropy < shuffled_bits

    @pytest.mark.parametrize(
        "adaptation",
        [
            AdaptationConfig(mixer_rate=0),
            AdaptationConfig(refiner_rate=0),
            AdaptationConfig(),
        ],
    )
    def test_adaptation_reduces_code_length_on_out_of_domain_text(
        self, model, adaptation
    ):
        texts = [generate_text(Random(99), 2_000, "fr").encode()]
        assert model.bits(texts, adaptation) < 0.98 * model.bits(
            texts, AdaptationConfig(mixer_rate=0, refiner_rate=0)
        )

    def test_score_is_independent_of_other_rows(self, spark, model, labelled):
        scores = dict(
            score_texts(documents(spark, labelled), model)
            .select("doc_id", "bits")
            .collect()
        )
        individual_scores = {
            row[0]: model.bits([row[1].encode() + b"\xff"])[0] for row in labelled
        }
        assert scores == pytest.approx(individual_scores, rel=1e-5)

    def test_scores_are_independent_of_broadcast_size(self, spark, labelled):
        docs = documents(
            spark,
            [
                *labelled,
                *labelled[:5],
                (None, None, None, None),
                (None, "zq 語", None, None),
            ],
        )
        small, large = (
            train_context_model(documents(spark, labelled[:20]), table_bits=bits)
            for bits in (9, 19)
        )
        scores, expected = (
            rows_of(score_texts(docs, model).drop("doc")) for model in (small, large)
        )
        assert scores == [
            (*row[:2], *(pytest.approx(value, rel=1e-6) for value in row[2:]))
            for row in expected
        ]
        held_out = [generate_text(Random(99), 100).encode()]
        assert small.bits(held_out) == pytest.approx(large.bits(held_out), rel=1e-6)
        assert (
            len(small.parts[0].contexts)
            <= 512
            < small.table.count()
            == len(large.parts[0].contexts)
        )

    def test_context_counts_are_exact(self, spark, labelled):
        expected = Counter()
        for row in labelled:
            nibbles = (b"\x00\x01" + row[1].encode() + b"\xff").hex()
            for position, order in (
                (position, order)
                for position in range(4, len(nibbles))
                for order in (1, 2)
            ):
                expected[
                    int(
                        "1" + nibbles[position - 2 * order - position % 2 : position],
                        16,
                    )
                ] += 1
        with session_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
        ):
            model = train_context_model(
                documents(spark, labelled), orders=(1, 2), table_bits=9
            )
        assert sorted(
            map(tuple, model.table.select("context", "n").collect())
        ) == sorted(expected.items())

    def test_trained_mixer_reduces_code_length_for_texts_shorter_than_one_step(
        self, model
    ):
        texts = [generate_text(Random(n), 40).encode()[:100] for n in range(100, 150)]
        untuned = replace(
            model,
            weights=context_mixing._initial_weights(4),
            gains=np.ones_like(model.gains),
        )
        assert model.bits(texts).sum() < untuned.bits(texts).sum()

    def test_trained_weights_are_independent_of_partitioning_and_table_size(
        self, spark, labelled
    ):
        docs = documents(spark, labelled)
        baseline = train_context_model(docs.coalesce(1))
        repartitioned = train_context_model(docs.repartition(3), table_bits=9)
        assert baseline.weights == pytest.approx(repartitioned.weights, abs=1e-6)
        assert baseline.gains == pytest.approx(repartitioned.gains, abs=1e-6)

    def test_untrained_model_uses_eight_bits_per_byte(self, spark):
        assert train_context_model(documents(spark, []), table_bits=9).bits(
            [b"abc"]
        ) == pytest.approx(24)

    @pytest.mark.parametrize(
        ("orders", "table_bits", "step_bytes"),
        [((1, 2, 3, 5), 9, 128), ((6, 0, 2), 0, 7)],
    )
    def test_scores_match_bit_by_bit_reference(
        self, spark, monkeypatch, labelled, orders, table_bits, step_bytes
    ):
        monkeypatch.setattr(context_mixing, "_GRAMS_HELD", 700)
        monkeypatch.setattr(batches, "_GRAMS_AT_ONCE", 501)
        rows = [*labelled, (-1, "zq 語\x00\x01", None, None)]
        adaptation = AdaptationConfig(step_bytes)
        with session_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
        ):
            model = train_context_model(
                documents(spark, labelled[:20]), orders, table_bits
            )
            scores = dict(
                score_texts(documents(spark, rows), model, adaptation)
                .select("doc_id", "bits")
                .collect()
            )
        odds = dict(model.table.select("context", "odds").collect())
        expected = {
            row[0]: brute_force.context_mixing_bits(
                odds, model, adaptation, row[1].encode() + b"\xff"
            )
            for row in rows
        }
        assert scores == pytest.approx(expected, rel=1e-5)

    def test_counts_and_rare_context_odds_are_packed_for_shuffle(
        self, spark, monkeypatch, labelled
    ):
        docs = documents(spark, labelled).coalesce(1)
        outputs = []
        map_in_arrow = type(docs).mapInArrow
        monkeypatch.setattr(
            type(docs),
            "mapInArrow",
            lambda *args: outputs.append(map_in_arrow(*args)) or outputs[-1],
        )
        model = train_context_model(docs, table_bits=9)
        assert 10 * outputs[0].count() < model.table.count()
        assert (
            "Join"
            not in score_texts(docs, model)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        for packed_df in outputs[-3:-1]:
            assert packed_df.selectExpr("avg(size(slots))").first()[0] > 100

    def test_small_task_emits_one_row_per_shuffle_partition(
        self, spark, monkeypatch, labelled
    ):
        monkeypatch.setattr(batches, "_GRAMS_AT_ONCE", 501)
        docs = documents(spark, labelled).coalesce(1)
        outputs = []
        map_in_arrow = type(docs).mapInArrow
        monkeypatch.setattr(
            type(docs),
            "mapInArrow",
            lambda *args: outputs.append(map_in_arrow(*args)) or outputs[-1],
        )
        with session_settings(spark, {"spark.sql.shuffle.partitions": "7"}):
            score_texts(docs, train_context_model(docs, table_bits=9))
            counts_df, requests_df, responses_df = outputs[0], *outputs[-3:-1]
            assert (counts_df.count(), requests_df.count(), responses_df.count()) == (
                7,
                7,
                7 * 7,
            )

    def test_scores_are_independent_of_shuffle_packing(
        self, spark, monkeypatch, labelled
    ):
        docs = (
            documents(spark, labelled[:-2])
            .coalesce(1)
            .union(documents(spark, labelled[-2:]))
        )
        model = train_context_model(docs, table_bits=9)
        expected = rows_of(model.table), rows_of(score_texts(docs, model))
        monkeypatch.setattr(shards, "_FEWEST_PER_SHARD", 40)
        monkeypatch.setattr(context_mixing, "_CONTEXTS_PER_SHARD", 300)
        monkeypatch.setattr(context_mixing, "_GRAMS_HELD", 2_000)
        monkeypatch.setattr(batches, "_GRAMS_AT_ONCE", 501)
        with session_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
        ):
            model = train_context_model(docs, table_bits=9)
            assert (rows_of(model.table), rows_of(score_texts(docs, model))) == expected

    def test_context_table_is_independent_of_batch_size(
        self, spark, monkeypatch, labelled
    ):
        expected = rows_of(train_context_model(documents(spark, labelled)).table)
        monkeypatch.setattr(context_mixing, "_GRAMS_HELD", 700)
        monkeypatch.setattr(context_mixing, "_ROWS_AT_ONCE", 101)
        monkeypatch.setattr(batches, "_GRAMS_AT_ONCE", 501)
        assert (
            rows_of(train_context_model(documents(spark, labelled)).table) == expected
        )

    def test_ngram_lookups_are_cached_across_batches(self, monkeypatch, model):
        coder = context_mixing.Coder(
            model.parts[0], model.weights, model.gains, AdaptationConfig()
        )
        texts = pa.array([generate_text(Random(99), 300).encode()])
        requested_slots = []
        look_up = coder.predictors.look_up
        expected = coder.code(texts)[0]
        monkeypatch.setattr(
            coder.predictors,
            "look_up",
            lambda slots: requested_slots.extend(slots) or look_up(slots),
        )
        assert coder.code(texts)[0] == expected
        assert not requested_slots

    @pytest.mark.parametrize("texts", [[], [b""], [b"", b""]])
    def test_empty_input_has_zero_code_length(self, model, texts):
        assert list(replace(model, table_bits=9).bits(texts)) == [0] * len(texts)


def test_shard_receives_lookups_packed_by_shard_or_partition(spark):
    n_shards = shards.shard_count(spark)
    small, large = np.split(np.arange(303 * n_shards), [3 * n_shards])
    packed = [
        shards.pack_by_shard_or_partition(values % n_shards, n_shards, values=values)
        for values in (small, large)
    ]
    assert [len(batch) for batch in packed] == [4, n_shards]
    lookups = spark.createDataFrame(pa.Table.from_batches(packed))
    shuffled_df = shards.copartition_with_lookups(
        spark.range(n_shards).toDF("shard"), lookups
    )
    table = shuffled_df.withColumn("task", F.spark_partition_id()).toArrow()
    values_by_shard = {}
    assert table["values"].null_count == 0
    for task in range(4):
        for batch, shard_lookups in shards.iter_batches_with_lookups(
            table.filter(table["task"].to_numpy() == task).to_batches(1)
        ):
            shard, values = batch["shard"][0].as_py(), np.concatenate(
                shard_lookups["values"].to_pylist()
            )
            values_by_shard[shard] = sorted(values[values % n_shards == shard])
            assert len(shard_lookups) == 2
    assert values_by_shard == {
        shard: list(range(shard, 303 * n_shards, n_shards)) for shard in range(n_shards)
    }


def test_key_indexes_are_stable_across_inserts():
    random = np.random.default_rng(1)
    indexer = KeyIndexer()
    expected = {}
    for size in (0, 1, 5, 3_000, 10, 20_000):
        keys = np.append(
            random.integers(-9_000, 9_000, size) << 20, np.zeros(size // 10, np.int64)
        )
        assert list(indexer.find(keys)) == [expected.get(key, 0) for key in keys]
        assert list(indexer.add(keys)) == [
            expected.setdefault(key, len(expected) + 1) for key in keys
        ]
    assert list(indexer.keys[1:]) == list(expected)


@pytest.mark.parametrize("common_words", [0, 40])
def test_words_outside_broadcast_vocabulary_are_counted_exactly(spark, common_words):
    is_training = ~(F.crc32(F.expr("string(doc_id)")) % 7).eqNullSafe(2)
    scores = unigram_scores(
        documents(spark, edge_case_rows()), is_training, common_words
    ).drop("doc")
    expected = sort_rows(
        (row[0], *row[2:]) for row in brute_force.unigram_scores(edge_case_rows())
    )
    assert rows_of(scores) == [
        (*row[:4], pytest.approx(row[4], rel=1e-10)) for row in expected
    ]
