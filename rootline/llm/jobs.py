"""Parquet-to-Parquet jobs for the corpus operators. Jobs never overwrite an existing path."""

import json

from pyspark.sql import DataFrame, SparkSession

from rootline.llm import (
    context_mixing,
    decontamination,
    language,
    model_files,
    repeats,
    simhash,
    suffix_index,
)
from rootline.llm.mixing import MixConfig, plan_mix
from rootline.llm.personal_data import redact_personal_data
from rootline.llm.quality import assess_quality, filter_by_quality
from rootline.llm.scratch import frugally
from rootline.llm.token_counts import count_document_tokens, list_token_files
from rootline.llm.token_table import write_token_table


def filter_quality(
    spark: SparkSession, source: str, output: str, report: bool = False
) -> None:
    """Drop documents that are low quality relative to their language and source."""
    docs = spark.read.parquet(source)
    _write(
        assess_quality(docs).drop("doc") if report else filter_by_quality(docs), output
    )


def deduplicate(
    spark: SparkSession,
    source: str,
    output: str,
    max_distance: int = simhash.MAX_DISTANCE,
    report: bool = False,
) -> None:
    """Keep one document from each group of near duplicates."""
    operator = simhash.find_near_duplicates if report else simhash.drop_near_duplicates
    _write(operator(spark.read.parquet(source), max_distance=max_distance), output)


def decontaminate(
    spark: SparkSession,
    source: str,
    benchmark: str,
    output: str,
    window: int = decontamination.WINDOW,
    percent: int = decontamination.PERCENT,
    report: bool = False,
) -> None:
    """Drop documents whose overlap with a benchmark reaches the threshold."""
    docs = spark.read.parquet(source)
    items = spark.read.parquet(benchmark)
    if report:
        _write(
            decontamination.find_contamination(docs, items, window, percent).drop(
                "doc"
            ),
            output,
        )
    else:
        _write(decontamination.drop_contaminated(docs, items, window, percent), output)


def cut_benchmark(
    spark: SparkSession,
    source: str,
    benchmark: str,
    output: str,
    window: int = decontamination.WINDOW,
) -> None:
    """Remove passages that match a benchmark, keeping all documents."""
    docs = spark.read.parquet(source)
    items = spark.read.parquet(benchmark)
    _write(decontamination.remove_benchmark_passages(docs, items, window), output)


def index_batch(
    spark: SparkSession,
    source: str,
    index: str,
    min_length: int = suffix_index.MIN_LENGTH,
) -> None:
    """Add new documents to a suffix index without rereading earlier batches."""
    suffix_index.SuffixIndex(spark, index, min_length).add(spark.read.parquet(source))


def cut_repeats(
    spark: SparkSession,
    source: str,
    output: str,
    min_length: int = suffix_index.MIN_LENGTH,
    index: str | None = None,
) -> None:
    """Write each document's repeated spans and the bytes that remain after removing them.

    With ``index``, the source must contain exactly the batches that were added to the index.
    """
    docs = spark.read.parquet(source)
    if index:
        _write(
            repeats.remove_indexed_repeats(
                docs, suffix_index.SuffixIndex(spark, index, min_length)
            ),
            output,
        )
    else:
        _write(repeats.remove_repeated_passages(docs, min_length), output)


def redact(
    spark: SparkSession, source: str, output: str, seeds: str | None = None
) -> None:
    """Replace personal data (PII) in all documents with a placeholder for its type."""
    seeds_df = spark.read.parquet(seeds) if seeds else None
    _write(redact_personal_data(spark.read.parquet(source), seeds_df), output)


def train_languages(spark: SparkSession, source: str, output: str) -> None:
    """Train language identification models on labelled documents and save them."""
    model_files.save_language_models(
        spark, language.train_language_models(spark.read.parquet(source)), output
    )


def identify_languages(
    spark: SparkSession, source: str, model: str, output: str
) -> None:
    """Predict each document's language with saved models."""
    models = model_files.load_language_models(spark, model)
    _write(language.identify_languages(spark.read.parquet(source), models), output)


def train_scorer(
    spark: SparkSession,
    source: str,
    output: str,
    table_bits: int = context_mixing.TABLE_BITS,
) -> None:
    """Train a context-mixing model on the documents and save it."""
    model = context_mixing.train_context_model(
        spark.read.parquet(source), table_bits=table_bits
    )
    model_files.save_context_model(spark, model, output)


def score(spark: SparkSession, source: str, model: str, output: str) -> None:
    """Score each document in bits per byte with a saved model."""
    scored = context_mixing.score_texts(
        spark.read.parquet(source), model_files.load_context_model(spark, model)
    )
    _write(scored.drop("doc"), output)


def mix(
    spark: SparkSession,
    source: str,
    weights: str,
    output: str,
    scale: float = MixConfig.scale,
    max_epochs: float = MixConfig.max_epochs,
    seed: int = MixConfig.seed,
    report: bool = False,
) -> None:
    """Upsample or downsample documents so that each source reaches its target share of words."""
    docs = spark.read.parquet(source)
    source_weights = (
        json.loads(weights)
        if weights.lstrip().startswith("{")
        else spark.read.parquet(weights)
    )
    plan = plan_mix(docs, source_weights, MixConfig(scale, max_epochs, seed=seed))
    _write(plan.usage() if report else plan.documents(docs), output)


def encode(
    spark: SparkSession,
    source: str,
    output: str,
    tokenizer_file: str | None = None,
    end_id: int = 0,
) -> None:
    """Write the documents as a table of token ids, including language and source if present."""
    docs = spark.read.parquet(source)
    metadata_columns = [name for name in ("lang", "source") if name in docs.columns]
    write_token_table(docs, output, tokenizer_file, end_id, metadata_columns)


def count_tokens(
    spark: SparkSession,
    token_files: str,
    output: str,
    separator: int,
    id_bytes: int = 2,
) -> None:
    """Split flat token files into documents and count the tokens in each."""
    _write(
        count_document_tokens(
            list_token_files(spark, token_files), separator, id_bytes
        ),
        output,
    )


def _write(df: DataFrame, path: str) -> None:
    with frugally(df.sparkSession):
        df.write.parquet(path, compression="zstd")
