"""End-to-end tests for the CLI commands, covering Parquet input and output and model persistence."""

from itertools import count
from random import Random

import numpy as np
import pytest

from rootline.llm import cli, model_files
from rootline.llm.context_mixing import score_texts, train_context_model
from rootline.llm.language import (
    LanguageModels,
    identify_languages,
    train_language_models,
)
from rootline.llm.token_table import read_token_table
from tests.comparison import sort_rows, rows_of
from tests.llm import brute_force
from tests.llm.corpora import benchmark_items, generate_text, write_corpus

TEXTS = [generate_text(Random(n + 10), 60) for n in range(3)]
# The email address is synthetic.
TEXTS += [
    TEXTS[0],
    "too short",
    dict(benchmark_items())[9],
    f"{generate_text(Random(7), 40)} jo@example.com",
]
ROWS = [(n, text, "en", "web") for n, text in enumerate(TEXTS)] + [
    (7, generate_text(Random(8), 60, "ru"), "ru", "books")
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("commands"), ROWS, benchmark_items())


@pytest.fixture
def run(spark, folder, tmp_path):
    """Provide a function that runs a command on the documents and returns its output directory."""
    run_ids = count()

    def run_command(*args):
        output = f"{tmp_path}/{next(run_ids)}"
        cli.main(
            [*args, "--source", f"{folder}/documents.parquet", "--output", output],
            spark,
        )
        return output

    return run_command


@pytest.mark.parametrize(
    ("command", "is_dropped", "dropped"),
    [
        ("filter-quality", "NOT kept", 4),
        ("deduplicate --max-distance 2", "component_id != doc_id", 3),
        ("decontaminate --benchmark {}/benchmark.parquet", "contaminated", 5),
    ],
)
def test_filter_drops_documents_flagged_in_report(
    spark, run, folder, command, is_dropped, dropped
):
    args = [part.format(folder) for part in command.split()]
    assert [row[:4] for row in rows_of(spark.read.parquet(run(*args)))] == ROWS[
        :dropped
    ] + ROWS[dropped + 1 :]
    assert rows_of(
        spark.read.parquet(run(*args, "--report")).where(is_dropped).select("doc_id")
    ) == [(dropped,)]


def test_cut_repeats_finds_duplicate_spans(spark, run):
    assert rows_of(
        spark.read.parquet(run("cut-repeats")).where("size(spans) > 0").select("doc_id")
    ) == [(0,), (3,)]


def test_index_accumulates_batches_across_runs(spark, run, tmp_path_factory):
    index_dir = f"{tmp_path_factory.mktemp('growing')}/index"
    with pytest.raises(ValueError, match="no batch"):
        run("cut-repeats", "--index", index_dir)
    for rows in (ROWS[:2], ROWS[2:]):
        batch_dir = write_corpus(tmp_path_factory.mktemp("batch"), rows, [])
        cli.main(
            [
                "index-batch",
                "--source",
                f"{batch_dir}/documents.parquet",
                "--index",
                index_dir,
            ],
            spark,
        )
    deduped_df = spark.read.parquet(run("cut-repeats", "--index", index_dir))
    assert rows_of(deduped_df.where("size(spans) > 0").select("doc_id")) == [(0,), (3,)]


def test_removes_benchmark_passages(spark, run, folder):
    decontaminated_df = spark.read.parquet(
        run("cut-benchmark", "--benchmark", f"{folder}/benchmark.parquet")
    )
    assert [row[:2] for row in rows_of(decontaminated_df)] == [
        (n, "" if n == 5 else text) for n, text, *_ in ROWS
    ]


def test_redacts_pii(spark, run):
    texts = [row[1] for row in rows_of(spark.read.parquet(run("redact")))]
    assert texts == [row[1].replace("jo@example.com", "[EMAIL]") for row in ROWS]


def test_mix_includes_only_weighted_sources(spark, run, tmp_path):
    spark.sql("SELECT 'books' AS source, 1 AS weight").write.parquet(
        f"{tmp_path}/weights"
    )
    for weights in ('{"books": 1}', f"{tmp_path}/weights"):
        mixed_df = spark.read.parquet(
            run("mix", "--weights", weights, "--max-epochs", "3.0")
        )
        assert [row[:4] for row in rows_of(mixed_df)] == [ROWS[7]] * 3


def test_encodes_and_counts_tokens(spark, run, tmp_path):
    digests_df = read_token_table(spark, run("encode")).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )
    assert rows_of(digests_df) == sort_rows(brute_force.token_digests(ROWS))
    np.array([5, 6, 9, 7, 9], "<u2").tofile(tmp_path / "flat.bin")
    cli.main(
        [
            "count-tokens",
            "--token-files",
            str(tmp_path),
            "--separator",
            "9",
            "--output",
            f"{tmp_path}/n",
        ],
        spark,
    )
    assert rows_of(spark.read.parquet(f"{tmp_path}/n").select("start", "n_tokens")) == [
        (0, 2),
        (3, 1),
    ]


def test_saved_models_match_freshly_trained_models(spark, run, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    predictions_df = spark.read.parquet(
        run("identify-languages", "--model", run("train-languages"))
    )
    assert rows_of(predictions_df) == rows_of(
        identify_languages(docs_df, train_language_models(docs_df))
    )
    scores_df = spark.read.parquet(
        run("score", "--model", run("train-scorer", "--table-bits", "14"))
    )
    assert rows_of(scores_df) == rows_of(
        score_texts(docs_df, train_context_model(docs_df, table_bits=14)).drop("doc")
    )


def test_empty_language_model_round_trips_and_rejects_overwrite(spark, tmp_path):
    empty_models = LanguageModels(3, {})
    path = f"{tmp_path}/model"
    model_files.save_language_models(spark, empty_models, path)
    assert not model_files.load_language_models(spark, path).trees
    with pytest.raises(Exception, match="already exists"):
        model_files.save_language_models(spark, empty_models, path)
