"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was
observed, after an escape from each longer one (method C of Moffat, 1990, with exclusions). Counts
are frozen after training, so a text's code length depends only on that text. The predicted language
is the one with the shortest code length.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rootline.llm.batches import (
    MAX_ORDER,
    byte_grams,
    split_batches,
    truncate_grams,
    segment_sums,
    sum_counts_by_key,
)
from rootline.llm.documents import (
    doc_id,
    document_key,
    label,
    explode_copies,
    text_or_empty,
)
from rootline.llm.scratch import stored
from rootline.plans.checkpoints import checkpoint
from rootline.plans.joins import lookup_join

UNDETERMINED = "und"
NODES_PER_PASS = 2_000_000

_BANDS_PER_DOUBLING = 16
_EMPTY_CONTEXT = 1
_MAX_BATCH_BYTES = 1 << 23


@dataclass(frozen=True)
class ContextTree:
    """A frozen PPM model for one language, holding code lengths for each context's bytes and escape.

    ``grams`` and ``contexts`` are sorted ascending and encoded as in ``batches.byte_grams``.
    """

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def from_counts(cls, grams: np.ndarray, counts: np.ndarray) -> "ContextTree":
        """Build the tree from n-grams sorted ascending, which must include all their lower-order suffixes."""
        contexts, context_indexes, n_symbols = np.unique(
            grams >> 8, return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_indexes, counts, len(contexts)) + n_symbols
        probs = counts / totals[context_indexes]

        # An escape excludes the bytes seen in this context, so renormalize the next shorter context without them.
        backoff_probs = np.full(len(grams), 1 / 256)
        for order in range(1, MAX_ORDER + 1):
            order_mask = grams >> 8 * (order + 1) == 1
            backoff_probs[order_mask] = probs[
                np.searchsorted(grams, truncate_grams(grams[order_mask], order - 1))
            ]
        excluded_mass = np.bincount(context_indexes, backoff_probs, len(contexts))
        remaining_mass = np.where(excluded_mass < 1, 1 - excluded_mass, 1)
        return cls(
            grams,
            -np.log2(probs),
            contexts,
            -np.log2(n_symbols / totals / remaining_mass),
        )

    def bits(self, grams: np.ndarray, max_order: int) -> np.ndarray:
        """Return the code length of the last byte of each n-gram."""
        bits = np.zeros(len(grams))
        is_coded = np.zeros(len(grams), bool)
        for order in range(max_order, -1, -1):
            pending = np.flatnonzero(~is_coded & (grams >> 8 * (order + 1) > 0))
            truncated = truncate_grams(grams[pending], order)
            is_coded[pending], symbol_bits = _look_up(
                self.grams, self.gram_bits, truncated
            )
            _, escape_bits = _look_up(self.contexts, self.escape_bits, truncated >> 8)
            bits[pending] += np.where(is_coded[pending], symbol_bits, escape_bits)
        return bits + 8 * ~is_coded


@dataclass(frozen=True)
class StoredTrees(Mapping[str, ContextTree]):
    """A mapping that lazily builds each tree from a Spark table. Tree ``sizes`` are known without loading."""

    table: DataFrame
    sizes: Mapping[str, int]
    build: Callable[[pa.Table], ContextTree]

    def __getitem__(self, lang: str) -> ContextTree:
        if lang not in self.sizes:
            raise KeyError(lang)
        return self.build(
            self.table.where(F.col("lang") == lang).drop("lang").toArrow()
        )

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self.sizes))

    def __len__(self) -> int:
        return len(self.sizes)


@dataclass(frozen=True)
class LanguageModels:
    """One context tree per language, sorted by language name."""

    order: int
    trees: Mapping[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits, with one row per text and one column per language."""
        trees = list(self.trees.values())
        bits = np.zeros((len(texts), len(trees)))
        for grams, bounds in byte_grams(texts, self.order):
            encoded = pa.array(grams).dictionary_encode()
            unique_grams = encoded.dictionary.to_numpy()
            indexes = encoded.indices.to_numpy().astype(np.intp)
            for column, tree in enumerate(trees):
                bits[:, column] += segment_sums(
                    tree.bits(unique_grams, self.order).take(indexes), bounds
                )
        return bits


def train_language_models(
    docs: DataFrame, order: int = 3, max_nodes: int | None = None
) -> LanguageModels:
    """Train one model per ``lang`` by counting contexts of up to ``order`` bytes over the full texts.

    By default, all counts are kept in a Spark table. Setting ``max_nodes`` gives a smaller, approximate model:
    the least frequent branches relative to their language are pruned and encoded with an escape. Rows without
    a language or text are ignored, and duplicate rows are each counted.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")
    labelled = docs.select(label("lang"), text_or_empty().alias("text")).dropna(
        subset="lang"
    )
    partial_counts = labelled.mapInArrow(
        partial(_count_grams, order=order), "lang STRING, gram BIGINT, n BIGINT"
    )
    counts = stored(
        partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")),
        "language-grams",
    )
    if max_nodes is not None:
        unigrams = counts.where(F.shiftright("gram", 8) == _EMPTY_CONTEXT)
        byte_totals = checkpoint(
            unigrams.groupBy("lang").agg(F.sum("n").alias("n_bytes"))
        )
        frequencies = lookup_join(counts, byte_totals, ["lang"]).withColumn(
            "share", F.col("n") / F.col("n_bytes")
        )
        counts = stored(
            _prune_grams(frequencies, max_nodes).select("lang", "gram", "n"),
            "pruned-grams",
        )
    return LanguageModels(
        order,
        StoredTrees(
            counts, dict(counts.groupBy("lang").count().collect()), _build_context_tree
        ),
    )


def identify_languages(
    docs: DataFrame, models: LanguageModels, nodes_per_pass: int = NODES_PER_PASS
) -> DataFrame:
    """Predict each document's language using only its full text, without shuffling any text.

    Returns ``doc_id``, ``lang_pred``, its posterior probability ``score`` under uniform priors, and the
    text's ``bits_per_byte`` in that language. Ties are broken by ascending language name. If the text is null or
    has no letters, or the model has no languages, the result is ``und`` with score 0 and null bits. Duplicate
    rows and null ids are each reported, other columns are ignored, and empty input returns no rows.

    Each pass over the texts broadcasts whole trees: as many as fit in ``nodes_per_pass``, or a single larger one.
    """
    text = (
        F.when(text_or_empty().rlike(r"\p{L}"), text_or_empty())
        .otherwise("")
        .alias("text")
    )
    passes = _plan_passes(models.trees, nodes_per_pass)
    key = doc_id() if len(passes) == 1 else document_key().alias("doc_id")
    texts, results = docs.select(key, text), []
    schema = f"{texts.select('doc_id').schema.toDDL()}, lang_pred STRING, score DOUBLE, bits_per_byte DOUBLE"
    for langs in passes:
        trees_bc = docs.sparkSession.sparkContext.broadcast(
            {lang: vars(models.trees[lang]) for lang in langs}
        )
        predictions = texts.mapInArrow(
            partial(_predict, order=models.order, shared=trees_bc),
            f"{schema}, bits DOUBLE",
        )
        if len(passes) == 1:
            return predictions.drop("bits")
        results.append(stored(predictions, "language-pass"))
        trees_bc.unpersist()
    return _merge_pass_predictions(results)


def _build_context_tree(counts: pa.Table) -> ContextTree:
    sorted_counts = counts.sort_by("gram")
    return ContextTree.from_counts(
        sorted_counts["gram"].to_numpy(), sorted_counts["n"].to_numpy()
    )


def _plan_passes(
    trees: Mapping[str, ContextTree], nodes_per_pass: int
) -> list[list[str]]:
    """Group languages into passes by tree size. Returns one empty pass if there are no languages."""
    passes, remaining_nodes = [[]], nodes_per_pass
    for lang in trees:
        size = (
            trees.sizes[lang]
            if isinstance(trees, StoredTrees)
            else len(trees[lang].grams)
        )
        if size > remaining_nodes and passes[-1]:
            passes.append([])
            remaining_nodes = nodes_per_pass
        passes[-1].append(lang)
        remaining_nodes -= size
    return passes


def _merge_pass_predictions(passes: list[DataFrame]) -> DataFrame:
    """Select each document's best prediction across passes and renormalize its posterior over all languages."""
    prediction = F.struct("bits", "lang_pred", "score", "bits_per_byte")
    deduplicated = (
        df.groupBy("doc_id").agg(
            F.min(prediction).alias("winner"), F.count("*").alias("n")
        )
        for df in passes
    )
    by_doc = reduce(DataFrame.unionByName, deduplicated).groupBy("doc_id")
    ranked = by_doc.agg(
        F.sort_array(F.collect_list("winner")).alias("ranks"),
        F.max("n").alias("copies"),
    )
    normalizer = "aggregate(ranks, 0D, (total, one) -> total + try_divide(pow(2, ranks[0].bits - one.bits), one.score))"
    best = ranked.selectExpr(
        "doc_id.doc_id",
        "ranks[0].lang_pred AS lang_pred",
        f"coalesce(1 / {normalizer}, 0D) AS score",
        "ranks[0].bits_per_byte AS bits_per_byte",
        "copies",
    )
    return explode_copies(best)


def _prune_grams(grams: DataFrame, max_nodes: int) -> DataFrame:
    """Keep the top ``max_nodes`` n-grams by ``share``. A histogram finds the cutoff, so only its bucket is sorted."""
    bucket = F.floor(_BANDS_PER_DOUBLING * F.log2("share"))
    remaining_nodes = max_nodes
    for bucket_id, n_grams in sorted(
        grams.groupBy(bucket).count().collect(), reverse=True
    ):
        if n_grams > remaining_nodes:
            # An n-gram's suffix is at least as frequent and has a smaller encoding, so it is never pruned first.
            cutoff_grams = (
                grams.where(bucket == bucket_id)
                .orderBy(F.desc("share"), "gram", "lang")
                .limit(remaining_nodes)
            )
            return grams.where(bucket > bucket_id).unionByName(cutoff_grams)
        remaining_nodes -= n_grams
    return grams


def _count_grams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _MAX_BATCH_BYTES):
        for lang in pc.unique(batch["lang"]):
            grams = counts = np.zeros(0, np.int64)
            for chunk_grams, _ in byte_grams(
                batch["text"].filter(pc.equal(batch["lang"], lang)), order
            ):
                unique_grams, n = np.unique(chunk_grams, return_counts=True)
                grams, counts = sum_counts_by_key(
                    np.append(grams, unique_grams), np.append(counts, n)
                )
            for depth in range(order + 1):
                has_context = grams >> 8 * (depth + 1) > 0
                truncated, n = sum_counts_by_key(
                    truncate_grams(grams[has_context], depth), counts[has_context]
                )
                yield pa.record_batch(
                    {"lang": pa.repeat(lang, len(truncated)), "gram": truncated, "n": n}
                )


def _predict(
    batches: Iterator[pa.RecordBatch], order: int, shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    models = LanguageModels(
        order, {lang: ContextTree(**arrays) for lang, arrays in shared.value.items()}
    )
    for batch in split_batches(batches, _MAX_BATCH_BYTES):
        yield _predict_batch(batch, models)


def _predict_batch(batch: pa.RecordBatch, models: LanguageModels) -> pa.RecordBatch:
    n_bytes = pc.binary_length(batch["text"]).to_numpy()
    is_scorable = (n_bytes > 0) & bool(models.trees)
    # Append an "undetermined" column, which is the minimum only for texts that cannot be scored.
    bits = np.column_stack(
        [models.code_lengths(batch["text"]), np.where(is_scorable, np.inf, -1)]
    )
    min_bits = bits.min(axis=1)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "lang_pred": pa.array([*models.trees, UNDETERMINED]).take(
                bits.argmin(axis=1)
            ),
            "score": is_scorable / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            "bits_per_byte": pa.array(
                min_bits / np.maximum(n_bytes, 1), mask=~is_scorable
            ),
            "bits": min_bits,
        }
    )


def _look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search the sorted ``keys``, returning whether each query key was found and its value (zero if not)."""
    indexes = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    is_found = keys[indexes] == query_keys
    return is_found, np.where(is_found, values[indexes], 0.0)
