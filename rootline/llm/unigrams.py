"""An exact word unigram model with add-one smoothing, used as a baseline for stronger language models."""

from collections.abc import Iterator
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rootline.llm.batches import (
    lengths_to_offsets,
    split_batches,
    split_words,
    segment_sums,
)
from rootline.llm.documents import document_key, explode_copies, text_or_empty
from rootline.llm.scratch import stored

MAX_COMMON_WORDS = 500_000

_MAX_BATCH_BYTES = 1 << 23
# Logarithms are summed in fixed point at this resolution, so scores do not depend on summation order.
_LOG_UNIT = 2.0**-36


def unigram_scores(
    docs: DataFrame, is_training: Column, max_common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Score every row using ASCII-lowercased word counts from the rows where ``is_training`` is true.

    A text's tokens are its words plus an end-of-sequence (EOS) token. Returns ``doc_id``, ``n_tokens``,
    ``n_known`` (seen in training), ``train_tokens``, the log10 probability ``score`` and the key ``doc``.
    A null or empty text has only the EOS token, duplicate rows are each counted, and every score is 0 if
    there are no training rows.

    Up to ``max_common_words`` of the most frequent words are broadcast to avoid shuffling hot keys.
    All other words are joined to the vocabulary, which has no size limit.
    """
    spark = docs.sparkSession
    texts = docs.select(
        document_key(),
        text_or_empty().alias("text"),
        is_training.eqNullSafe(True).alias("is_training"),
    )
    counts = texts.drop("doc").mapInArrow(
        _count_words, "word STRING, n_all BIGINT, n BIGINT"
    )
    vocabulary = stored(
        counts.groupBy("word").agg(
            F.sum("n_all").alias("n_all"), F.sum("n").alias("n")
        ),
        "vocabulary",
    )
    n_words, n_distinct = vocabulary.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)
    ).first()
    n_eos = texts.where("is_training").count()
    n_tokens = n_words + n_eos
    vocab_size = n_distinct + (n_eos > 0)

    broadcast = spark.sparkContext.broadcast(
        _most_frequent_words(vocabulary, max_common_words).select("word", "n").toArrow()
    )

    def score_common_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _MAX_BATCH_BYTES):
            yield _score_common_words(batch, broadcast.value)

    schema = f"{texts.select('doc').schema.toDDL()}, n_words BIGINT, n_known BIGINT, logs DOUBLE, rare ARRAY<STRING>"
    common_scores = stored(
        texts.drop("is_training").mapInArrow(score_common_words, schema),
        "common-word-scores",
    )
    rare_words = common_scores.select("doc", F.explode("rare").alias("word")).join(
        vocabulary.where("n > 0"), "word"
    )
    log_units = F.round(F.log10(F.col("n") + 1) / _LOG_UNIT).cast("decimal(18, 0)")
    rare_scores = rare_words.groupBy("doc").agg(
        F.count("*").alias("n_rare"), F.sum(log_units).alias("units")
    )

    # Every copy of a duplicate row contributed its rare words, so those totals are divided by the number of copies.
    deduplicated = common_scores.groupBy("doc", "n_words", "n_known", "logs").agg(
        F.count("*").alias("copies")
    )
    scored = deduplicated.join(rare_scores, "doc", "left").selectExpr(
        "doc.doc_id",
        "n_words + 1 AS n_tokens",
        f"n_known + coalesce(n_rare, 0) DIV copies + {int(n_eos > 0)} AS n_known",
        f"{n_tokens}L AS train_tokens",
        f"logs + double(coalesce(units, 0)) / copies * {_LOG_UNIT}D + {log10(n_eos + 1)}D"
        f" - (n_words + 1) * {log10(n_tokens + vocab_size + 1)}D AS score",
        "doc",
        "copies",
    )
    return explode_copies(scored)


def _most_frequent_words(vocabulary: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent words, using a histogram cutoff to avoid ranking them in a task."""
    frequency_bucket = F.floor(8 * F.log2("n_all"))
    running_total = 0
    for bucket, n_words in sorted(
        vocabulary.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        running_total += n_words
        if running_total > limit:
            return vocabulary.where(frequency_bucket > bucket)
    return vocabulary


def _dictionary_encode_words(
    batch: pa.RecordBatch,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, each occurrence's dictionary index, and the offsets that delimit each text's words."""
    words, offsets = split_words(pc.ascii_lower(batch["text"]))
    encoded = words.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), offsets


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _MAX_BATCH_BYTES):
        words, indices, offsets = _dictionary_encode_words(batch)
        in_training = np.repeat(
            batch["is_training"].to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        n_all, n_train = (
            np.bincount(subset, minlength=len(words))
            for subset in (indices, indices[in_training])
        )
        yield pa.record_batch({"word": words, "n_all": n_all, "n": n_train})


def _score_common_words(
    batch: pa.RecordBatch, common_words: pa.Table
) -> pa.RecordBatch:
    words, indices, offsets = _dictionary_encode_words(batch)
    match_indices = pc.index_in(common_words["word"], words).fill_null(-1).to_numpy()
    counts = np.full(len(words), -1)
    counts[match_indices[match_indices >= 0]] = common_words["n"].to_numpy()[
        match_indices >= 0
    ]
    is_rare = (counts < 0)[indices]
    rare_offsets = lengths_to_offsets(segment_sums(is_rare, offsets)).astype(np.int32)
    return pa.record_batch(
        {
            "doc": batch["doc"],
            "n_words": np.diff(offsets),
            "n_known": segment_sums((counts > 0)[indices], offsets),
            "logs": segment_sums(np.log10(np.maximum(counts, 0) + 1)[indices], offsets),
            "rare": pa.ListArray.from_arrays(
                rare_offsets, words.take(indices[is_rare])
            ),
        }
    )
