"""Quality rules with adaptive thresholds per language and source.

Typical values vary: German has longer words than English, and a programming forum has more symbols
than a newspaper. Each signal therefore gets a quantile sketch per language and source, and a document is
rejected when it falls far outside its group's interquartile range (IQR). Unlike a percentile cutoff,
these Tukey fences reject nothing from a group that has no outliers.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rootline.llm import sketches
from rootline.llm.batches import (
    get_text_buffers,
    intervals_to_mask,
    split_batches,
    split_words,
    segment_sums,
)
from rootline.llm.documents import document_key, text_or_empty, exclude_documents
from rootline.llm.scratch import stored
from rootline.plans.checkpoints import checkpoint
from rootline.plans.joins import lookup_join

# Characters that are rare in prose and common in markup and spam.
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
# Too short or too repetitive to be useful, regardless of language and source.
BASE_FAILED = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# n_echoes counts words that are identical to the preceding word.
COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_echoes",
)

_GROUP_KEYS = ("lang", "source")
_MAX_BATCH_BYTES = 1 << 21
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Rule:
    """An outlier check on a SQL expression over ``COUNTS``. Flags high values, and low ones too if ``two_sided``.

    ``least_spread`` is a floor on each group's IQR. Without it, a signal that is zero in most
    documents would reject every document with a nonzero value.
    """

    name: str
    signal: str
    least_spread: float
    two_sided: bool = False


RULES = (
    Rule("word_length", "try_divide(word_chars, n_words)", 0.75, two_sided=True),
    Rule("symbols", "try_divide(n_symbols, word_chars)", 0.015),
    Rule("capitals", "try_divide(n_capitals, word_chars)", 0.05),
    Rule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.125),
    Rule("echoed_words", "try_divide(n_echoes, n_words)", 0.1),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    iqr_factor: float = 3.0,
    min_group_size: int = 30,
) -> DataFrame:
    """Evaluate each row against the thresholds for its ``lang`` and ``source``, fitted on all of ``docs``.

    Returns ``doc_id``, the ``COUNTS``, ``base_failed``, the names of the ``broken_rules``, ``kept`` and the
    key ``doc``. A null or empty text has no words and fails the base rule. A null language or source
    forms its own group, and duplicate rows are each counted. A value equal to a threshold passes. Long texts
    are measured in full, other columns are ignored, and empty input returns no rows.
    """
    metrics = stored(measure_texts(docs), "quality-measures")
    return apply_thresholds(
        metrics,
        fit_thresholds(
            sketch_signals(metrics, rules), rules, iqr_factor, min_group_size
        ),
        rules,
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    iqr_factor: float = 3.0,
    min_group_size: int = 30,
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all their columns."""
    return exclude_documents(
        docs,
        assess_quality(docs, rules, iqr_factor, min_group_size).where("NOT kept"),
        *_GROUP_KEYS,
    )


def measure_texts(docs: DataFrame) -> DataFrame:
    """Compute the key ``doc``, the ``COUNTS`` and ``base_failed`` for every row."""
    texts = docs.select(document_key(*_GROUP_KEYS), text_or_empty().alias("text"))
    schema = texts.select(
        "doc", *(F.lit(None).cast("bigint").alias(name) for name in COUNTS)
    ).schema
    return texts.mapInArrow(_measure_batches, schema).withColumn(
        "base_failed", F.expr(BASE_FAILED)
    )


def sketch_signals(metrics: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Build a sketch per ``lang``, ``source`` and ``rule``. Sketches of several corpora can be merged by union."""
    signals = F.create_map(
        *(part for rule in rules for part in (F.lit(rule.name), F.expr(rule.signal)))
    )
    values = metrics.where("NOT base_failed").select(
        "doc.*", F.explode(signals).alias("rule", "value")
    )
    return sketches.sketch(values, [*_GROUP_KEYS, "rule"], "value")


def fit_thresholds(
    signal_sketches: DataFrame,
    rules: Sequence[Rule] = RULES,
    iqr_factor: float = 3.0,
    min_group_size: int = 30,
) -> DataFrame:
    """Return a ``fences`` map per ``lang`` and ``source``, from each rule to its ``low`` and ``high`` thresholds.

    The thresholds lie ``iqr_factor`` times the IQR outside the quartiles. A group with fewer than ``min_group_size``
    documents falls back to the merged sketches of its language or, if that is also too small, of the corpus.
    """
    signal_sketches = checkpoint(
        signal_sketches.withColumn("language", F.struct("lang"))
    ).df

    def quartiles(name: str, *keys: str) -> DataFrame:
        estimates = sketches.quantiles(
            signal_sketches, [*keys, "rule"], lower=0.25, upper=0.75
        )
        return estimates.select(
            *keys, "rule", F.struct("n", "lower", "upper").alias(name)
        )

    levels = lookup_join(
        quartiles("own", "language", *_GROUP_KEYS),
        checkpoint(quartiles("related", "language")),
        ["language", "rule"],
    )
    levels = lookup_join(levels, checkpoint(quartiles("overall")), ["rule"])
    eligible_levels = (
        F.when(F.col(name)["n"] >= min_group_size, F.col(name))
        for name in ("own", "related")
    )
    selected = levels.select(
        *_GROUP_KEYS, "rule", F.coalesce(*eligible_levels, "overall").alias("quartile")
    )

    min_iqrs = F.create_map(
        *(F.lit(part) for rule in rules for part in (rule.name, rule.least_spread))
    )
    lower = F.col("quartile.lower")
    upper = F.col("quartile.upper")
    margin = iqr_factor * F.greatest(upper - lower, min_iqrs[F.col("rule")])
    rule_bounds = F.struct(
        "rule", F.struct((lower - margin).alias("low"), (upper + margin).alias("high"))
    )
    return selected.groupBy(*_GROUP_KEYS).agg(
        F.map_from_entries(F.collect_list(rule_bounds)).alias("fences")
    )


def apply_thresholds(
    metrics: DataFrame, thresholds: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Check document metrics against their group's thresholds. Groups without thresholds use only the base rule."""
    by_rule = F.struct(*(F.col("fences")[rule.name].alias(rule.name) for rule in rules))
    group_bounds = checkpoint(
        thresholds.select(
            F.struct(*_GROUP_KEYS).alias("group"), by_rule.alias("fences")
        )
    )
    keyed_metrics = metrics.withColumn(
        "group", F.struct(*(f"doc.{name}" for name in _GROUP_KEYS))
    )
    violations = F.array_compact(
        F.array(*(F.when(_violates_rule(rule), rule.name) for rule in rules))
    )
    evaluated = lookup_join(keyed_metrics, group_bounds, ["group"]).withColumn(
        "broken_rules", violations
    )
    passed = ~F.col("base_failed") & (F.size("broken_rules") == 0)
    return evaluated.select(
        "doc.doc_id",
        *COUNTS,
        "base_failed",
        "broken_rules",
        passed.alias("kept"),
        "doc",
    )


def _violates_rule(rule: Rule) -> Column:
    value = F.expr(rule.signal)
    bounds = F.col("fences")[rule.name]
    return (
        ~value.between(bounds["low"], bounds["high"])
        if rule.two_sided
        else value > bounds["high"]
    )


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    for batch in split_batches(batches, _MAX_BATCH_BYTES):
        data, offsets = get_text_buffers(batch["text"])
        words, word_offsets = split_words(batch["text"])
        word_ids = words.dictionary_encode().indices.to_numpy().view(np.uint32)
        row_ids = np.repeat(
            np.arange(len(batch), dtype=np.uint32), np.diff(word_offsets)
        )
        repeats_previous = (word_ids[1:] == word_ids[:-1]) & (
            row_ids[1:] == row_ids[:-1]
        )
        n_lines, n_distinct_lines = np.array(
            [_count_lines(text.as_buffer().to_pybytes()) for text in batch["text"]]
        ).T
        counts = {
            "n_words": np.diff(word_offsets),
            "word_chars": segment_sums(pc.utf8_length(words).to_numpy(), word_offsets),
            "n_symbols": segment_sums(is_symbol[data], offsets),
            "n_dup_lines": n_lines - n_distinct_lines,
            "n_repeat_words": segment_sums(
                _in_repeated_windows(word_ids, row_ids), word_offsets
            ),
            "n_lines": n_lines,
            "n_capitals": segment_sums(
                (data >= ord("A")) & (data <= ord("Z")), offsets
            ),
            "n_echoes": np.bincount(
                row_ids[1:][repeats_previous], minlength=len(batch)
            ),
        }
        yield pa.record_batch({"doc": batch["doc"], **counts})


def _count_lines(text: bytes) -> tuple[int, int]:
    """Return the total and distinct counts of non-blank lines."""
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines), len(set(lines))


def _in_repeated_windows(word_ids: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
    """Flag words in windows that repeat within the same text. Candidates are found by hash, then compared exactly."""
    if len(word_ids) < REPEAT_WINDOW:
        return np.zeros(len(word_ids), bool)
    windows = sliding_window_view(word_ids, REPEAT_WINDOW)
    start_rows = row_ids[: len(windows)]
    end_rows = row_ids[REPEAT_WINDOW - 1 :]
    hashes = start_rows.astype(np.uint64)
    for column in windows.T:
        hashes = hashes * _HASH_MULTIPLIER + column
    ordered = np.sort(hashes)
    is_candidate = pc.is_in(
        hashes, pa.array(ordered[1:][ordered[1:] == ordered[:-1]])
    ).to_numpy(zero_copy_only=False)
    candidates = np.flatnonzero(is_candidate & (start_rows == end_rows))

    keys = (
        np.column_stack([row_ids[candidates], windows[candidates]])
        .view(f"V{4 * (REPEAT_WINDOW + 1)}")
        .ravel()
    )
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    starts = candidates[counts[inverse] > 1]
    return intervals_to_mask(starts, starts + REPEAT_WINDOW, len(word_ids))
