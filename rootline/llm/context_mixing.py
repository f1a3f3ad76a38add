"""Score texts in bits per byte using online logistic context mixing (Mahoney, 2005).

Each text is predicted bit by bit, in three stages:

1. Several *predictors* each use the preceding few bytes as context and estimate the odds of the next bit from
   what followed that context in the training corpus.
2. A *mixer* computes a weighted sum of their log-odds. A *gate* selects the weight set based on the number of
   known contexts and on which nibble of the byte is being coded.
3. An adaptive map *refines* the result by applying a gain for each confidence bucket.

Predictor counts are additive, so all training texts are counted in parallel. Weights and gains are learned
online: each text starts from the mean of the training texts' final values and takes a gradient step every
128 bytes. The mixer never sees a bit before predicting it, and each text is scored independently of the
others in its batch.

Each context has one row in a Spark table that grows with the corpus. The most frequent contexts are broadcast
and the rest are fetched as needed through a shuffle, so the broadcast size does not affect scores.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import pairwise, repeat
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rootline.llm.batches import (
    MAX_ORDER,
    byte_grams,
    get_text_buffers,
    split_batches,
    truncate_grams,
    sum_counts_by_key,
)
from rootline.llm.documents import document_key, text_or_empty
from rootline.llm.numbering import KeyIndexer
from rootline.llm.scratch import frugally, stored
from rootline.llm.shards import (
    copartition_with_lookups,
    repartition_by_shard,
    pack_by_shard,
    pack_by_shard_or_partition,
    shard_count,
    iter_batches_with_lookups,
)
from rootline.plans import settings

ORDERS = (1, 2, 3, 5)
TABLE_BITS = 19

# This byte never occurs in UTF-8, so it is safe to use as the end-of-text marker.
_END_MARKER = b"\xff"
# Each context predicts one nibble. Log-odds are quantized to integer multiples of _ODDS_STEP.
_NIBBLES = 16
_ODDS_STEP = 1 / 12
_PRIOR_COUNT = 0.15
_GRAMS_HELD = 1 << 20
_CONTEXTS_PER_SHARD = 1 << 18
_ROWS_AT_ONCE = 1 << 16
_TEXTS_PER_CHUNK = 192
_MAX_BATCH_BYTES = 1 << 23
_CONFIDENCE_BANDS = 11
# With gains of at most 2, this log-odds limit keeps the product of four bits' odds within float32 range.
_MAX_CONFIDENCE = 10.9
# Weights are summed in fixed point with this unit, so their mean does not depend on summation order.
_WEIGHT_UNIT = 2.0**-16
# A prime modulus makes the shard depend on every byte of the context.
_SHARD_PRIME = 1_000_003


@dataclass(frozen=True)
class AdaptationConfig:
    """Learning rates for per-text online adaptation, with one gradient step every ``step_bytes`` bytes."""

    step_bytes: int = 128
    mixer_rate: float = 0.0015
    refiner_rate: float = 0.0005


class Predictors:
    """An in-memory subset of a model's table. ``contexts`` must be distinct.

    ``odds[row, nibble]`` packs the log-odds in favour of each of the nibble's four bits into one integer,
    which is always nonzero for an observed context.
    """

    def __init__(self, orders: Sequence[int], contexts: np.ndarray, odds: np.ndarray):
        self.orders = orders
        self.contexts = contexts
        self.odds = odds

    @cached_property
    def _numbering(self) -> KeyIndexer:
        """The context index, built lazily so it is not broadcast and is reused across a worker's tasks."""
        indexer = KeyIndexer()
        indexer.add(self.contexts)
        return indexer

    @classmethod
    def from_rows(cls, orders: Sequence[int], rows: pa.Table) -> "Predictors":
        """Build predictors from the ``context`` and ``odds`` columns of model table rows."""
        odds = (
            get_text_buffers(rows["odds"].combine_chunks())[0]
            .view(np.uint32)
            .reshape(-1, _NIBBLES)
        )
        return cls(orders, rows["context"].to_numpy(), odds)

    def missing(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the slots whose contexts are missing from this most-frequent subset, with each slot's text index.

        A byte's shorter contexts are at least as frequent as its longest, so if the longest is present, all are.
        """
        max_order = max(self.orders)
        for grams, offsets in byte_grams(texts, max_order):
            positions = np.flatnonzero(
                self._numbering.find(truncate_grams(grams, max_order) >> 4) == 0
            )
            grams = grams.take(positions)
            slots = np.concatenate(
                [
                    nibble_slots
                    for order in self.orders
                    for nibble_slots in _nibble_slots(truncate_grams(grams, order))
                ]
            )
            missing_indices = np.flatnonzero(self._numbering.find(slots >> 4) == 0)
            text_indices = np.searchsorted(offsets, positions, "right") - 1
            yield slots[missing_indices], text_indices.take(
                missing_indices, mode="wrap"
            )

    def look_up(self, slots: np.ndarray) -> np.ndarray:
        """Return the packed odds for each slot, or zero if its context is not in this subset."""
        if not len(self.contexts):
            return np.zeros(len(slots), np.uint32)
        rows = self._numbering.find(slots >> 4) - np.int64(1)
        return self.odds.take(rows << 4 | slots & 15) * (rows >= 0)


class Coder:
    """Computes code lengths from predictors and the initial mixer ``weights`` and refiner ``gains``.

    Odds are cached per n-gram to avoid repeated lookups.
    """

    def __init__(
        self,
        predictors: Predictors,
        weights: np.ndarray,
        gains: np.ndarray,
        adaptation: AdaptationConfig,
    ):
        self.predictors = predictors
        self.weights = weights
        self.gains = gains
        self.adaptation = adaptation
        self.supply(np.zeros(0, np.int64), np.zeros(0, np.uint32))
        self._forget()

    def supply(self, slots: np.ndarray, odds: np.ndarray) -> None:
        """Set the fallback odds for upcoming texts. Slots found neither here nor in the predictors count as unseen."""
        self._fetched = KeyIndexer()
        slot_ids = self._fetched.add(slots)
        self._fetched_odds = np.zeros(len(self._fetched.keys), np.uint32)
        self._fetched_odds[slot_ids] = odds.view(np.uint32)

    def code(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's code length in bits and its final weights and gains. Texts are batched by length."""
        gram_ids = self._gram_numbers(texts)
        offsets = get_text_buffers(texts)[1]
        lengths = np.diff(offsets)
        bits, weights, gains = (
            np.zeros((len(texts), *shape))
            for shape in ((), self.weights.shape, self.gains.shape)
        )
        longest_first = np.argsort(-lengths)
        for start in range(0, len(texts), _TEXTS_PER_CHUNK):
            rows = longest_first[start : start + _TEXTS_PER_CHUNK]
            bits[rows], weights[rows], gains[rows] = self._code(
                gram_ids, offsets[rows], lengths[rows]
            )
        return bits, weights, gains

    def _forget(self) -> None:
        self._grams, self._odds = KeyIndexer(), np.zeros(
            (1, 2, len(self.weights)), np.uint32
        )

    def _gram_numbers(self, texts: pa.Array) -> np.ndarray:
        """Return each byte's row in the (n-gram, nibble, predictor) odds cache, followed by ``step_bytes`` zeros."""
        if len(self._odds) > _GRAMS_HELD:
            self._forget()
        n_cached = len(self._grams.keys)
        gram_ids = [
            self._grams.add(grams)
            for grams, _ in byte_grams(texts, max(self.predictors.orders))
        ]
        starts = range(n_cached, len(self._grams.keys), _ROWS_AT_ONCE)
        odds = [
            self._odds_of(self._grams.keys[start : start + _ROWS_AT_ONCE])
            for start in starts
        ]
        self._odds = np.concatenate([self._odds, *odds])
        return np.concatenate(
            [*gram_ids, np.zeros(self.adaptation.step_bytes, np.int32)]
        )

    def _odds_of(self, grams: np.ndarray) -> np.ndarray:
        odds = np.empty((len(grams), 2, len(self.weights)), np.uint32)
        for predictor_index, order in enumerate(self.predictors.orders):
            for nibble_index, slots in enumerate(
                _nibble_slots(truncate_grams(grams, order))
            ):
                odds[:, nibble_index, predictor_index] = self._look_up(slots)
        return odds

    def _look_up(self, slots: np.ndarray) -> np.ndarray:
        odds = self.predictors.look_up(slots)
        missing_indices = np.flatnonzero(odds == 0)
        odds[missing_indices] = self._fetched_odds.take(
            self._fetched.find(slots.take(missing_indices))
        )
        return odds

    def _code(
        self, gram_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute code lengths and final weights and gains for a chunk of texts sorted by descending length.

        Array axes are (bit, predictor, nibble), where the last axis flattens (text, high/low nibble, byte).
        Most nibbles have all contexts known and use the last gate. Only partial matches are gated individually.
        """
        adaptation = self.adaptation
        step = self.adaptation.step_bytes
        n_inputs = len(self.weights)
        weights = np.tile(
            self.weights.reshape(n_inputs, -1, 2).T, (len(lengths), 1, 1)
        ).copy()
        gains = np.tile(self.gains, (len(lengths), 1))
        bucket_offsets = _CONFIDENCE_BANDS * np.arange(
            len(lengths), dtype=np.int16
        ).repeat(2 * step)
        min_order_index = np.argmin(self.predictors.orders)
        max_order_index = np.argmax(self.predictors.orders)
        windows = np.lib.stride_tricks.sliding_window_view(gram_ids, step)
        input_indices = np.arange(n_inputs)[:, None]
        # Matrix multiplication sums in byte position order, which keeps rounding consistent across gates.
        ones = np.ones((step, 2), np.float32)
        nats = np.zeros(len(lengths))
        n_active = len(lengths)

        for offset in range(0, lengths[0], step):
            while lengths[n_active - 1] <= offset:
                n_active -= 1
            rows = windows[starts[:n_active] + offset]
            n_full = np.count_nonzero(lengths >= offset + step)
            valid_mask = (
                np.arange(offset, offset + step) < lengths[n_full:n_active, None]
            )
            rows[n_full:] *= valid_mask
            packed_odds = (
                self._odds.take(rows, axis=0, mode="wrap")
                .transpose(3, 0, 2, 1)
                .reshape(n_inputs, -1)
            )
            inputs = _unpack_odds(packed_odds)

            partial_indices = np.flatnonzero(
                (packed_odds[max_order_index] == 0)
                & (packed_odds[min_order_index] != 0)
            )
            gates = partial_indices // step * (n_inputs + 1) + (
                packed_odds.take(partial_indices, axis=1) != 0
            ).sum(axis=0)
            scaled_weights = weights[: 2 * n_active] * _ODDS_STEP
            gated_weights = scaled_weights[:, -1].T.repeat(step, axis=1)
            weight_indices = (n_inputs * gates + input_indices).ravel()
            partial_indices = (
                partial_indices + gated_weights.shape[1] * input_indices
            ).ravel()
            gated_weights.put(partial_indices, scaled_weights.take(weight_indices))

            logits = np.einsum("bin,in->bn", inputs, gated_weights)
            logits.clip(-_MAX_CONFIDENCE, _MAX_CONFIDENCE, out=logits)
            buckets = logits.astype(np.int16)
            buckets = np.add(
                np.abs(buckets, out=buckets),
                bucket_offsets[: buckets.shape[1]],
                out=buckets,
            ).astype(np.intp)
            neg_gains = np.negative(gains).take(buckets, mode="wrap")
            odds_against = neg_gains * logits
            inverse_probs = 1 + np.exp(odds_against, out=odds_against)
            losses = np.log(inverse_probs.prod(axis=0)).reshape(n_active, 2, step)
            losses[n_full:] *= valid_mask[:, None]
            nats[:n_active] += losses.reshape(n_active, -1).sum(axis=1)

            error = np.divide(odds_against, inverse_probs, out=inverse_probs)
            nibble_grads = np.einsum(
                "bin,bn->in",
                inputs,
                np.multiply(error, neg_gains, out=neg_gains),
                out=gated_weights,
            )
            weight_grads = np.zeros_like(scaled_weights)
            np.add.at(
                weight_grads.ravel(), weight_indices, nibble_grads.take(partial_indices)
            )
            nibble_grads.put(partial_indices, 0)
            weight_grads[:, -1] = (
                (nibble_grads.reshape(-1, step) @ ones)[:, 0].reshape(n_inputs, -1).T
            )
            weights[: 2 * n_active] -= adaptation.mixer_rate * _ODDS_STEP * weight_grads
            gain_updates = np.bincount(
                buckets.ravel(),
                np.multiply(error, logits, out=logits).ravel(),
                n_active * _CONFIDENCE_BANDS,
            )
            gains[:n_active] = (
                gains[:n_active]
                + adaptation.refiner_rate * gain_updates.reshape(n_active, -1)
            ).clip(0.25, 2)

        weights = (
            weights.reshape(len(lengths), 2, -1, n_inputs)
            .swapaxes(1, 3)
            .reshape(len(lengths), n_inputs, -1)
        )
        return nats / log(2), weights, gains


@dataclass(frozen=True)
class ContextModel:
    """Predictors for each context length in ``orders`` (in bytes), with the initial ``weights`` and ``gains``.

    ``table`` has one row per observed ``context``, with its count ``n`` and 64 bytes of ``odds``: one per
    bit of each nibble value. At most ``2 ** table_bits`` rows are broadcast.
    """

    orders: Sequence[int]
    table: DataFrame
    table_bits: int
    weights: np.ndarray
    gains: np.ndarray

    @cached_property
    def histogram(self) -> dict[int, int]:
        """The number of contexts per frequency bucket, in descending order of frequency."""
        return dict(
            sorted(
                self.table.groupBy(_frequency_band()).count().collect(), reverse=True
            )
        )

    @cached_property
    def parts(self) -> tuple[Predictors, DataFrame | None]:
        """Predictors for the most frequent contexts and a DataFrame of the rest, if any, split by frequency bucket."""
        bucket_col = _frequency_band()
        remaining_capacity = 1 << self.table_bits
        frequent, rare = self.table, None
        for bucket, n_contexts in self.histogram.items():
            remaining_capacity -= n_contexts
            if remaining_capacity < 0:
                frequent = self.table.where(bucket_col > bucket)
                rare = self.table.where(bucket_col <= bucket)
                break
        frequent_rows = (
            frequent.select("context", "n", "odds")
            .toArrow()
            .sort_by([("n", "descending")])
        )
        return Predictors.from_rows(self.orders, frequent_rows), rare

    def bits(
        self, texts: Sequence[bytes], adaptation: AdaptationConfig = AdaptationConfig()
    ) -> np.ndarray:
        """Compute the code length in bits of each byte string on the driver. Intended for small inputs."""
        (frequent, rare), text_array = self.parts, pa.array(texts, pa.large_binary())
        coder = Coder(frequent, self.weights, self.gains, adaptation)
        if rare is not None and any(texts):
            slots = np.unique(
                np.concatenate([slots for slots, _ in frequent.missing(text_array)])
            )
            lookup_keys = rare.sparkSession.createDataFrame(
                pa.table({"context": slots >> 4})
            )
            rare_predictors = Predictors.from_rows(
                self.orders, rare.join(lookup_keys, "context", "left_semi").toArrow()
            )
            coder.supply(slots, rare_predictors.look_up(slots))
        return coder.code(text_array)[0]


def train_context_model(
    docs: DataFrame, orders: Sequence[int] = ORDERS, table_bits: int = TABLE_BITS
) -> ContextModel:
    """Count the nibbles following each context, then fit the initial weights and gains, using every text in full.

    Contexts are never pruned or merged. ``table_bits`` only limits the broadcast size, to
    ``72 * 2 ** table_bits`` bytes. Duplicate rows are all counted, and an empty corpus gives every bit even odds.
    """
    if not all(0 <= order <= MAX_ORDER for order in orders):
        raise ValueError(f"orders must be between 0 and {MAX_ORDER}")
    if table_bits < 0:
        raise ValueError("table_bits must not be negative")
    n_shards = shard_count(docs.sparkSession)
    count_partition = partial(_count_orders, orders=orders, n_shards=n_shards)
    counts = docs.select(_terminated_text()).mapInArrow(
        count_partition, "shard BIGINT, grams ARRAY<BIGINT>, n ARRAY<BIGINT>"
    )
    schema = "context BIGINT, n BIGINT, odds BINARY, odds_of_others BINARY"
    table = stored(
        repartition_by_shard(counts).mapInArrow(
            partial(_sum_contexts, n_shards=n_shards), schema
        ),
        "contexts",
    )

    # Fit on leave-one-out odds; otherwise label leakage would make rare contexts look like perfect predictors.
    leave_one_out = table.where("n > 1").selectExpr(
        "context", "n", "odds_of_others AS odds"
    )
    weights = _initial_weights(len(orders))
    gains = np.ones(_CONFIDENCE_BANDS, np.float32)
    fitted_model = _fit_initial_weights(
        ContextModel(tuple(orders), leave_one_out, table_bits, weights, gains), docs
    )
    return replace(fitted_model, table=table.drop("odds_of_others"))


def score_texts(
    docs: DataFrame,
    model: ContextModel,
    adaptation: AdaptationConfig = AdaptationConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``bits``, ``bits_per_byte`` and the document key ``doc`` for each row.

    The end-of-text marker is coded as an extra byte, so null and empty texts also have a positive code length.
    Texts are never truncated, duplicate rows score the same, extra columns are ignored, and empty input
    produces an empty result. Texts are shuffled only if the model has more contexts than it broadcasts.
    """
    schema = (
        f"{docs.select(document_key()).schema.toDDL()}, n_bytes BIGINT, bits DOUBLE"
    )
    scored = _map_texts(docs, model, adaptation, _compute_code_lengths, schema)
    return scored.selectExpr(
        "doc.doc_id", "n_bytes", "bits", "bits / (n_bytes + 1) AS bits_per_byte", "doc"
    )


def _fit_initial_weights(model: ContextModel, docs: DataFrame) -> ContextModel:
    """Return a model initialized with the mean of all texts' final weights and gains, weighted by byte length."""
    partial_sums = _map_texts(
        docs,
        model,
        AdaptationConfig(),
        _sum_weights,
        "place BIGINT, units BIGINT, n_bytes BIGINT",
    )
    with frugally(docs.sparkSession):
        totals = (
            partial_sums.groupBy("place")
            .agg(F.sum(F.col("units").cast("decimal(19, 0)")), F.sum("n_bytes"))
            .collect()
        )
    if not totals:
        return model
    means = np.array(
        [int(units) / n_bytes * _WEIGHT_UNIT for _, units, n_bytes in sorted(totals)],
        np.float32,
    )
    weights, gains = np.split(means, [model.weights.size])
    return replace(model, weights=weights.reshape(model.weights.shape), gains=gains)


def _map_texts(
    docs: DataFrame,
    model: ContextModel,
    adaptation: AdaptationConfig,
    report: Callable[[Coder, pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``report`` to each batch of ``doc`` and ``text``, with a coder holding all the odds the batch needs.

    Odds that are not broadcast are fetched by shuffling lookup requests from text shards to context shards.
    """
    (frequent, rare), orders, weights, gains = (
        model.parts,
        model.orders,
        model.weights,
        model.gains,
    )
    broadcast_predictors = docs.sparkSession.sparkContext.broadcast(
        Predictors(orders, frequent.contexts, frequent.odds)
    )
    n_shards = shard_count(docs.sparkSession)
    n_partitions = settings.shuffle_partitions(docs.sparkSession)
    n_rare = sum(model.histogram.values()) - len(frequent.contexts)
    n_context_shards = n_partitions * ceil(
        n_rare / (n_partitions * _CONTEXTS_PER_SHARD)
    )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slots, text_shards in _find_missing_slots(
            batches, broadcast_predictors.value
        ):
            yield pack_by_shard(
                _get_shard(slots >> 4, n_context_shards),
                slots=slots,
                askers=text_shards,
            )

    def resolve_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for requests, contexts in iter_batches_with_lookups(batches):
            slots = _flatten_to_numpy(requests["slots"])
            text_shards = _flatten_to_numpy(requests["askers"])
            odds = Predictors.from_rows(orders, contexts).look_up(slots)
            hits = np.flatnonzero(odds)
            yield pack_by_shard_or_partition(
                text_shards[hits],
                n_shards,
                slots=slots[hits],
                odds=odds[hits].view(np.int32),
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch], has_lookups: bool
    ) -> Iterator[pa.RecordBatch]:
        coder = Coder(broadcast_predictors.value, weights, gains, adaptation)
        for rows, lookups in (
            iter_batches_with_lookups(batches)
            if has_lookups
            else zip(batches, repeat(None))
        ):
            if has_lookups:
                coder.supply(
                    _flatten_to_numpy(lookups["slots"]),
                    _flatten_to_numpy(lookups["odds"]),
                )
            for batch in split_batches([rows], _MAX_BATCH_BYTES):
                yield report(coder, batch)

    texts = docs.select(document_key(), _terminated_text())
    if rare is not None:
        texts = texts.withColumn("shard", F.pmod(F.xxhash64("doc"), F.lit(n_shards)))
        requests = texts.drop("doc").mapInArrow(
            build_requests, "shard BIGINT, slots ARRAY<BIGINT>, askers ARRAY<INT>"
        )
        contexts = rare.select(
            _get_shard(F.col("context"), n_context_shards).alias("shard"),
            "context",
            "odds",
        )
        response_schema = "shard BIGINT, slots ARRAY<BIGINT>, odds ARRAY<INT>"
        texts = copartition_with_lookups(
            texts,
            copartition_with_lookups(requests, contexts).mapInArrow(
                resolve_requests, response_schema
            ),
        )
    return texts.mapInArrow(
        partial(process_partition, has_lookups=rare is not None), schema
    )


def _frequency_band() -> Column:
    return F.floor(8 * F.log2("n"))


def _get_shard(contexts: np.ndarray | Column, n_shards: int) -> np.ndarray | Column:
    return contexts % _SHARD_PRIME % n_shards


def _flatten_to_numpy(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _find_missing_slots(
    batches: Iterator[pa.RecordBatch], predictors: Predictors
) -> Iterator[list[np.ndarray]]:
    """Yield the slots missing from ``predictors`` and the text shards needing them, buffered to limit chunk count."""
    buffer = []
    for batch in split_batches(batches, _MAX_BATCH_BYTES):
        for slots, text_indices in predictors.missing(batch["text"]):
            buffer.append(
                _distinct_pairs(slots, batch["shard"].to_numpy()[text_indices])
            )
            if sum(len(text_shards) for _, text_shards in buffer) > _GRAMS_HELD:
                yield [np.concatenate(column) for column in zip(*buffer)]
                buffer = []
    if buffer:
        yield [np.concatenate(column) for column in zip(*buffer)]


def _distinct_pairs(
    slots: np.ndarray, shards: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    encoded = pa.array(slots).dictionary_encode()
    pairs = pc.unique(shards << 32 | encoded.indices.to_numpy()).to_numpy()
    return encoded.dictionary.to_numpy()[pairs & 0xFFFFFFFF], (pairs >> 32).astype(
        np.int32
    )


def _compute_code_lengths(coder: Coder, batch: pa.RecordBatch) -> pa.RecordBatch:
    bits, _, _ = coder.code(batch["text"])
    n_bytes = np.diff(get_text_buffers(batch["text"])[1]) - len(_END_MARKER)
    return pa.record_batch({"doc": batch["doc"], "n_bytes": n_bytes, "bits": bits})


def _sum_weights(coder: Coder, batch: pa.RecordBatch) -> pa.RecordBatch:
    _, weights, gains = coder.code(batch["text"])
    lengths = np.diff(get_text_buffers(batch["text"])[1])
    weighted_params = (
        np.column_stack([weights.reshape(len(batch), -1), gains]) * lengths[:, None]
    )
    units = np.rint(weighted_params / _WEIGHT_UNIT).astype(np.int64).sum(axis=0)
    n_bytes = np.full(len(units), lengths.sum())
    return pa.record_batch(
        {"place": np.arange(len(units)), "units": units, "n_bytes": n_bytes}
    )


def _terminated_text() -> Column:
    return F.concat(text_or_empty().cast("binary"), F.lit(_END_MARKER)).alias("text")


def _initial_weights(n_inputs: int) -> np.ndarray:
    """Return a (predictor, gate) weight matrix that favours the longest known contexts."""
    longest_known = np.repeat(np.arange(n_inputs + 1), 2) - 1
    backoff = longest_known - np.arange(n_inputs)[:, None]
    return np.select(
        [backoff == 0, backoff == 1, backoff == 2], [0.5, 0.4, 0.25]
    ).astype(np.float32)


def _nibble_slots(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the high- and low-nibble slots of truncated n-grams. A slot is a packed (marker, context, nibble) key."""
    return grams >> 4, grams


def _count_orders(
    batches: Iterator[pa.RecordBatch], orders: Sequence[int], n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield n-gram counts for all orders together, sharded by context bytes so both nibbles share a shard."""
    for grams, counts in _count_grams(batches, max(orders)):
        counts_by_order = [(truncate_grams(grams, max(orders)), counts)]
        # Roll up each order from the next higher one, which has far fewer n-grams than the raw texts.
        for order in sorted(set(orders), reverse=True)[1:]:
            encoded = pa.array(truncate_grams(grams, order)).dictionary_encode()
            grams = encoded.dictionary.to_numpy()
            counts = np.bincount(encoded.indices, counts).astype(np.int64)
            counts_by_order.append((grams, counts))
        grams, counts = map(np.concatenate, zip(*counts_by_order))
        yield pack_by_shard_or_partition(
            _get_shard(grams >> 8, n_shards), n_shards, grams=grams, n=counts
        )


def _count_grams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Count n-grams within a task, flushing partial counts whenever the in-memory limit is exceeded."""
    indexer = KeyIndexer()
    counts = np.zeros(1, np.int64)
    for batch in split_batches(batches, _MAX_BATCH_BYTES):
        for grams, _ in byte_grams(batch["text"], order):
            if len(counts) > 2 * _GRAMS_HELD:
                yield indexer.keys[1:], counts[1:]
                indexer = KeyIndexer()
                counts = np.zeros(1, np.int64)
            gram_ids = indexer.add(grams)
            counts = np.pad(counts, (0, len(indexer.keys) - len(counts)))
            np.add.at(counts, gram_ids, 1)
    if len(counts) > 1:
        yield indexer.keys[1:], counts[1:]


def _sum_contexts(
    batches: Iterator[pa.RecordBatch], n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate n-gram counts, sorted by ascending shard, into one row per context.

    Each batch's last shard is carried over because it may continue in the next batch.
    """
    grams = counts = np.zeros(0, np.int64)
    for batch in batches:
        grams, counts = sum_counts_by_key(
            np.append(grams, _flatten_to_numpy(batch["grams"])),
            np.append(counts, _flatten_to_numpy(batch["n"])),
        )
        is_pending = _get_shard(grams >> 8, n_shards) >= batch["shard"][-1].as_py()
        yield from _context_batches(grams[~is_pending], counts[~is_pending])
        grams = grams[is_pending]
        counts = counts[is_pending]
    yield from _context_batches(grams, counts)


def _context_batches(grams: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Yield bounded-size batches of context rows for both nibbles of the n-grams."""
    slots, n = sum_counts_by_key(
        np.concatenate(_nibble_slots(grams)), np.tile(counts, 2)
    )
    batch_starts = np.searchsorted(slots, slots[::_ROWS_AT_ONCE] >> 4 << 4)
    for start, end in pairwise([*batch_starts, len(slots)]):
        yield _context_rows(slots[start:end], n[start:end])


def _context_rows(slots: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    contexts, rows = np.unique(slots >> 4, return_inverse=True)
    counts = np.zeros((len(contexts), _NIBBLES), np.int64)
    counts[rows, slots & 15] = n
    odds, leave_one_out_odds = (
        _as_binary(_log_odds(counts, n_held_out)) for n_held_out in (0, 1)
    )
    return pa.record_batch(
        {
            "context": contexts,
            "n": counts.sum(axis=1),
            "odds": odds,
            "odds_of_others": leave_one_out_odds,
        }
    )


def _unpack_odds(odds: np.ndarray) -> np.ndarray:
    """Unpack the four per-bit log-odds along a new leading axis. A narrowing cast is faster than indexing bytes."""
    unpacked = np.empty((4, odds.size), np.int8)
    for bit in range(4):
        unpacked[bit, :-1] = np.ndarray(odds.size - 1, "<u4", odds.ravel(), offset=bit)
    unpacked[:, -1] = odds.ravel()[-1:].view(np.int8)
    return unpacked.reshape(4, *odds.shape)


def _as_binary(odds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.binary(4 * _NIBBLES), len(odds), [None, pa.py_buffer(odds)]
    ).cast(pa.binary())


def _log_odds(counts: np.ndarray, n_held_out: int) -> np.ndarray:
    """Convert each context's nibble counts to quantized log-odds for each bit, given the nibble's preceding bits.

    Each nibble's odds are computed with ``n_held_out`` of its own occurrences excluded.
    """
    odds = np.empty((*counts.shape, 4), np.int8)
    prefix_counts = counts
    for bit in reversed(range(4)):
        branch_counts = prefix_counts.reshape(len(counts), 1 << bit, 2)
        prefix_counts = branch_counts[..., 0] + branch_counts[..., 1]
        ratio = (np.maximum(branch_counts - n_held_out, 0) + _PRIOR_COUNT) / (
            branch_counts[..., ::-1] + _PRIOR_COUNT
        )
        quantized = (
            np.clip(np.rint(np.log(ratio) / _ODDS_STEP), -127, 127)
            .astype(np.int8)
            .reshape(len(counts), -1)
        )
        if bit == 0:
            # Zero is reserved for unseen contexts, so shift even odds in observed ones by one quantization step.
            quantized = np.where(
                (quantized == 0) & (prefix_counts > n_held_out), [1, -1], quantized
            )
        odds[..., bit] = quantized.repeat(8 >> bit, axis=1)
    return odds
