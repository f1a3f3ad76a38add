"""Predefined ``(spark, data_dir)`` queries that run the corpus operators and replace long outputs with digests."""

from collections.abc import Sequence
from math import log10

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rootline.llm.context_mixing import score_texts, train_context_model
from rootline.llm.decontamination import find_contamination
from rootline.llm.language import identify_languages, train_language_models
from rootline.llm.mixing import MixConfig, plan_mix
from rootline.llm.personal_data import (
    DISCOVERED_SUFFIX,
    SEED_REGEXES,
    find_personal_data,
)
from rootline.llm.quality import assess_quality
from rootline.llm.repeats import remove_repeated_passages
from rootline.llm.scratch import stored
from rootline.llm.simhash import find_near_duplicates
from rootline.llm.token_table import checksum_token_table, write_token_table
from rootline.llm.unigrams import unigram_scores
from rootline.plans.checkpoints import new_scratch_path
from rootline.queries.dataset import table_path

UPSAMPLING_CONFIG = MixConfig(scale=1.5, max_epochs=2)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document corpus from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def rotating_weights() -> Column:
    """Return weights that cycle through 3, 1, 2 over the sources sorted by name."""
    return F.expr("array(3, 1, 2)[int(source_no % 3)]")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and digest of validated spans, and all its spans as ``kind:start:end``."""

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(kinds: Sequence[str]) -> Column:
        spans = F.concat(*map(filter_spans, kinds))
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in SEED_REGEXES
        ),
        F.sha2(format_spans(list(SEED_REGEXES)), 256).alias("base_sha256"),
        format_spans(
            [*SEED_REGEXES, *(kind + DISCOVERED_SUFFIX for kind in SEED_REGEXES)]
        ).alias("spans"),
    )


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as a token table, then read it back and return each document's offset, length and checksum."""
    path = new_scratch_path(spark, "token-table")
    write_token_table(read_documents(spark, data_dir), path)
    return checksum_token_table(spark, path).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on three quarters of the documents and predict the language of every document."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(n_folds=4)
    predictions = stored(
        identify_languages(docs, train_language_models(docs.where(~held_out))),
        "languages",
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of at least 200 bytes and return per-document removal counts and a digest of what remains."""
    return remove_repeated_passages(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on six sevenths of the corpus and return each document's unigram and context-mixing log10 probability."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(n_folds=7)
    baseline = (
        unigram_scores(docs, ~held_out)
        .drop("doc_id")
        .distinct()
        .withColumnRenamed("score", "base_score")
    )
    scored = stored(
        score_texts(docs, train_context_model(docs.where(~held_out))), "code-lengths"
    )
    return scored.join(baseline.hint("merge"), "doc").select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        (-log10(2) * F.col("bits")).alias("score"),
        "bits_per_byte",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words that overlap benchmark items, and a digest of the matching item ids."""
    return find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NORMALIZED_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_NORMALIZED_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_NORMALIZED_WORDS_SQL} AS words, least(len(words), 13) AS n FROM benchmark),
grams AS (
  SELECT item_id, n, unnest(list_transform(range(1, len(words) - n + 2), lambda i: words[i:i + n - 1])) AS gram
  FROM items WHERE n > 0),
numbered AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS first FROM docs),
windows AS (
  SELECT doc_id, first, list(word) OVER (PARTITION BY doc_id ORDER BY first ROWS BETWEEN 0 PRECEDING AND 12 FOLLOWING)
         AS ahead FROM numbered),
prefixes AS (SELECT doc_id, first, ahead[:n] AS gram FROM windows, (SELECT DISTINCT n FROM grams)),
hits AS (SELECT doc_id, item_id, unnest(range(first, first + n)) AS word FROM prefixes JOIN grams USING (gram))
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the minimum id among its near duplicates."""
    groups = find_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the thresholds for its language and source."""
    return assess_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("broken_rules", ",").alias("broken_rules"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5 times the size of the corpus."""
    mix = plan_mix(
        read_documents(spark, data_dir), rotating_weights(), UPSAMPLING_CONFIG
    )
    return mix.usage().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def _is_held_out(n_folds: int) -> Column:
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(2)
