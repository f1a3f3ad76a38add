"""Mix the sources of a corpus to target weights, in fixed-length blocks of words.

Each source's documents are concatenated in pseudorandom order and split into blocks. Each output
shard samples its slot count per source from a multinomial distribution. A source's n-th slot gets the
n-th block of a pseudorandom permutation, with a new permutation for each epoch, so blocks are sampled
without replacement within an epoch. Slots are then joined to blocks on the block index.

The result is independent of input partitioning. Neither a source nor the list of sources has to be
collected in one place, so sources can be as fine-grained as individual websites.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import count
from math import gcd

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rootline.llm.batches import lengths_to_offsets, split_batches, split_words
from rootline.llm.documents import (
    WORD_PATTERN,
    document_key,
    explode_numbered_copies,
    pack_documents,
    text_or_empty,
    unpack_with_text,
    extract_words,
)
from rootline.llm.scratch import stored
from rootline.plans import settings
from rootline.plans.checkpoints import SizedDataFrame, checkpoint
from rootline.plans.joins import lookup_join
from rootline.plans.ordering import KeyedWindow

# Per-source weights: a mapping, a DataFrame of (source, weight) rows, or an expression over the columns source,
# source_size and source_no. source_no is the zero-based index of the source in code point order, nulls last.
Weights = Mapping[str | None, float] | DataFrame | Column

_DRAWS_AT_ONCE = 1 << 16
_GOLDEN_SECTION = (5**0.5 - 1) / 2
_SHARDS_PER_GROUP = 64
# Sum weights as decimals so that targets do not depend on summation order.
_WEIGHT_TYPE = "decimal(28, 12)"
_MAX_BATCH_BYTES = 1 << 22
_ROW_KEY = ["doc", "copy"]
_SLOTS_SCHEMA = "shard BIGINT, slot BIGINT, source_no BIGINT, epoch BIGINT, block BIGINT, n_words BIGINT"


@dataclass(frozen=True)
class MixConfig:
    """Mix settings. The target size is ``scale`` times the corpus word count, capped at ``max_epochs`` per source."""

    scale: float = 1.0
    max_epochs: float = 2
    block_words: int = 1_024
    shard_blocks: int = 4_096
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix. It contains no document text.

    ``sources`` holds each source's ``source_size`` and ``target``. ``placed`` holds each row's ``size`` and
    ``offset`` within its source. ``slots`` maps each slot of each shard to a block. A row is identified
    by its ``doc`` key and by ``copy``, its index among rows with the same key.
    """

    recipe: MixConfig
    sources: SizedDataFrame
    placed: DataFrame
    slots: DataFrame

    def pieces(self) -> DataFrame:
        """Return each slot's document slices: ``n_words`` from ``first_word`` (1-based), at block offset ``place``."""
        length = self.recipe.block_words
        block_expr = f"explode(sequence(offset DIV {length}, (offset + size - 1) DIV {length})) AS block"
        doc_blocks = self.placed.where("size > 0").selectExpr("*", block_expr)
        slices = doc_blocks.join(self.slots, ["source_no", "block"]).selectExpr(
            *_ROW_KEY,
            "size",
            "shard",
            "slot",
            "epoch",
            f"greatest(offset - block * {length}, 0) AS place",
            f"int(greatest(block * {length} - offset, 0)) + 1 AS first_word",
            f"int(least(offset + size, block * {length} + n_words) - greatest(offset, block * {length})) AS n_words",
        )
        return slices.where("n_words > 0")

    def usage(self) -> DataFrame:
        """Report ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and words ``taken`` per input row."""
        sampled_counts = (
            self.pieces().groupBy(*_ROW_KEY).agg(F.sum("n_words").alias("taken"))
        )
        rows = self.placed.join(sampled_counts, _ROW_KEY, "left")
        rows = lookup_join(rows, self.sources, ["source_no"], skewed_like=self.placed)
        return rows.selectExpr(
            "doc.doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Return ``(shard, slot, source, words)`` rows. A source's last block in an epoch or the mix may be partial."""
        texts = docs.select(
            document_key("source"), text_or_empty().alias("text")
        ).dropDuplicates(["doc"])
        slice_struct = F.struct("shard", "slot", "place", "first_word", "n_words")
        slices = (
            self.pieces()
            .groupBy(*_ROW_KEY)
            .agg(F.collect_list(slice_struct).alias("pieces"))
        )
        tokenized = texts.join(slices, "doc").select(
            "doc.source", extract_words(F.col("text")).alias("words"), "pieces"
        )
        part = F.struct(
            "place", F.slice("words", "first_word", "n_words").alias("words")
        )
        parts = (
            tokenized.select("source", "words", F.inline("pieces"))
            .withColumn("part", part)
            .drop("words")
        )
        sorted_parts = F.sort_array(F.collect_list("part"))
        return parts.groupBy("shard", "slot", "source").agg(
            F.flatten(sorted_parts["words"]).alias("words")
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the mix with the schema of ``docs``, emitting each row once per epoch that samples it.

        If an epoch samples only some of a row's blocks, its text is reduced to the words in those blocks.
        """
        sorted_slices = F.sort_array(F.collect_list(F.struct("first_word", "n_words")))
        by_epoch = (
            self.pieces()
            .groupBy(*_ROW_KEY, "size", "epoch")
            .agg(sorted_slices.alias("pieces"))
        )
        rows = pack_documents(docs, "source")
        if not self.placed.where("copy > 0").isEmpty():
            rows = rows.dropDuplicates(["doc"])
        rows = rows.join(by_epoch, "doc").select("row", "size", "pieces")

        is_complete = F.aggregate(
            "pieces.n_words", F.lit(0), lambda acc, n: acc + n
        ) == F.col("size")
        rows = rows.withColumn(
            "words",
            F.when(
                ~is_complete,
                extract_words(F.col("row.text"), rf"{WORD_PATTERN}[\x20\x09-\x0D]*"),
            ),
        )
        parts = F.transform(
            "pieces", lambda part: F.slice("words", part["first_word"], part["n_words"])
        )
        return unpack_with_text(
            rows, F.coalesce(F.array_join(F.flatten(parts), ""), "row.text")
        )


def plan_mix(
    docs: DataFrame, weights: Weights, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of documents weighted by ``source``. Each source contributes its target, rounded to whole words.

    Null is treated as a separate source, and sources without a weight are not sampled. Null or empty text has
    size 0 and is never sampled. Duplicate rows are each counted and sampled separately.
    Long texts span multiple blocks, other columns are ignored, and empty input produces an empty mix.
    Weights are rounded to twelve decimal places and summed per source. A negative weight raises ``ValueError``.
    """
    texts = docs.select(document_key("source"), text_or_empty().alias("text"))
    word_counts = texts.mapInArrow(
        _count_words, f"{texts.select('doc').schema.toDDL()}, size BIGINT"
    )
    doc_sizes = stored(
        word_counts.groupBy("doc", "size").agg(F.count("*").alias("copies")),
        "document-sizes",
    )
    totals = doc_sizes.groupBy("doc.source").agg(
        F.expr("sum(size * copies) AS source_size")
    )

    # All sources share one window key, which is split into ranges if it is too large for a single task.
    totals = checkpoint(
        totals.selectExpr(
            "*", "0 AS sequence", "coalesce('0' || source, '1') AS sort_key"
        )
    )
    window = KeyedWindow.of(totals, "sequence", "sort_key")
    numbered = window.running_total(totals.df, "source_no", F.lit(1)).withColumn(
        "source_no", F.expr("source_no - 1")
    )
    targets = source_targets(
        _join_weights(numbered, weights), config.scale, config.max_epochs
    )
    quotas = window.running_total(
        _with_quotas(targets, config.block_words), "quotas_so_far", F.col("quota")
    )
    quotas = checkpoint(quotas, n_slots="coalesce(sum(quota), 0)")

    sources = quotas.select("source_no", "source", "source_size", "target")
    slots = stored(_assign_slots(quotas.df, quotas.metrics["n_slots"], config), "slots")
    doc_offsets = stored(
        _with_source_offsets(explode_numbered_copies(doc_sizes), sources, config.seed),
        "placed",
    )
    return MixPlan(config, sources, doc_offsets, slots)


def source_targets(sources: DataFrame, scale: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to each ``(source_size, weight)`` row: its weighted share of ``scale`` times the total words.

    Each source is capped at ``max_epochs``, and the excess is redistributed to the others until no further
    source reaches its cap. Each iteration collects only three aggregates to the driver.
    """
    weight = F.col("weight").cast("double")
    cap = float(max_epochs) * F.col("source_size")
    weighted = checkpoint(
        sources.withColumn(
            "weight", F.coalesce(F.col("weight").cast(_WEIGHT_TYPE), F.lit(0))
        ),
        all_words="coalesce(sum(source_size), 0)",
        all_weight="double(coalesce(sum(weight), 0))",
        n_weighted="count_if(weight > 0)",
        n_negative="count_if(weight < 0)",
    )
    if weighted.metrics["n_negative"]:
        raise ValueError("Weights must not be negative")
    remaining_words = total_target = float(scale) * weighted.metrics["all_words"]
    n_uncapped = weighted.metrics["n_weighted"]
    uncapped_weight = weighted.metrics["all_weight"]
    while n_uncapped:
        is_uncapped = remaining_words * weight / uncapped_weight < cap
        prev_n_uncapped = n_uncapped
        totals = weighted.df.where(weight > 0).agg(
            F.count_if(is_uncapped),
            F.sum(F.when(is_uncapped, F.col("weight")).otherwise(0)).cast("double"),
            F.sum(F.when(is_uncapped, 0).otherwise(F.col("source_size"))),
        )
        n_uncapped, uncapped_weight, capped_size = totals.first()
        remaining_words = total_target - max_epochs * capped_size
        if n_uncapped >= prev_n_uncapped:
            break
    target = (
        F.least(remaining_words * weight / uncapped_weight, cap) if n_uncapped else cap
    )
    return weighted.df.withColumn("target", F.when(weight > 0, target).otherwise(0.0))


def draw_counts(
    quotas: np.ndarray, sizes: Sequence[int], rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """For each size, yield a multinomial sample of that many slots, weighted by the sources' remaining quotas.

    Draws that exceed a source's quota are resampled, so every quota is eventually met exactly.
    """
    remaining = quotas.copy()
    for size in sizes:
        counts = np.zeros_like(remaining)
        while (n_unfilled := size - counts.sum()) > 0:
            sampled = np.minimum(
                rng.multinomial(n_unfilled, remaining / remaining.sum()), remaining
            )
            counts = counts + sampled
            remaining = remaining - sampled
        yield counts


def permute_indexes(
    indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of ``range(size)``, without materializing it.

    Uses a Feistel network over the next power of four, with cycle walking until the value is back in range.
    """
    values, sizes, keys = (array.astype(np.uint64) for array in (indexes, sizes, keys))
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_index in range(4):
            left, right = (
                right,
                left ^ _hash64(right + _hash64(4 * keys[pending] + round_index)) & mask,
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _hash64(values: np.ndarray) -> np.ndarray:
    # Constants from SplitMix64.
    values = values + 0x9E3779B97F4A7C15
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def _join_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Column):
        return sources.withColumn("weight", weights)
    if isinstance(weights, Mapping):
        names = pa.array(list(weights), pa.string())
        values = pa.array(list(weights.values()), pa.float64())
        weights = sources.sparkSession.createDataFrame(
            pa.table({"source": names, "weight": values})
        )
    source_weights = weights.groupBy(F.col("source").cast("string").alias("listed"))
    source_weights = source_weights.agg(
        F.sum(F.col("weight").cast(_WEIGHT_TYPE)).alias("weight")
    )
    return sources.join(
        source_weights, F.col("source").eqNullSafe(F.col("listed")), "left"
    ).drop("listed")


def _with_quotas(targets: DataFrame, length: int) -> DataFrame:
    """Add each source's rounded word target (``to_give``) and the number of blocks it requires (``quota``)."""

    def block_count_sql(words_sql: str) -> str:
        return f"(({words_sql} + {length - 1}) DIV {length})"

    quota = f"(to_give DIV source_size) * {block_count_sql('source_size')} + {block_count_sql('to_give % source_size')}"
    rounded = targets.withColumn("to_give", F.rint("target").cast("bigint"))
    return rounded.selectExpr("*", f"if(to_give > 0, {quota}, 0) AS quota")


def _assign_slots(quotas: DataFrame, n_slots: int, config: MixConfig) -> DataFrame:
    """Distribute all draws across shard groups and fill each group in one task.

    A coprime stride based on the golden ratio visits every slot once and spreads each source evenly across groups.
    Groups have a fixed slot count, which bounds the sources per group regardless of the total number of sources.
    """
    stride = next(
        step
        for step in count(max(1, int(n_slots * _GOLDEN_SECTION)))
        if gcd(step, n_slots) == 1
    )
    chunks = quotas.where("quota > 0").selectExpr(
        "*", f"explode(sequence(0, quota - 1, {_DRAWS_AT_ONCE})) AS run"
    )
    repartitioned = chunks.repartition(
        settings.shuffle_partitions(quotas.sparkSession), "source_no", "run"
    )
    draws = repartitioned.selectExpr(
        "*", f"explode(sequence(run, least(run + {_DRAWS_AT_ONCE}, quota) - 1)) AS draw"
    )
    global_slot = f"CAST(quotas_so_far - quota + draw AS DECIMAL(18, 0)) * {stride}BD % {max(1, n_slots)}BD"
    first_shard = f"({global_slot}) DIV {_SHARDS_PER_GROUP * config.shard_blocks} * {_SHARDS_PER_GROUP} AS first_shard"
    assigned = draws.selectExpr(
        first_shard, "source_no", "draw", "source_size", "to_give"
    )

    def fill_group(group: pa.Table) -> pa.Table:
        return _fill_shards(group, config)

    return assigned.groupBy("first_shard").applyInArrow(fill_group, _SLOTS_SCHEMA)


def _fill_shards(group: pa.Table, config: MixConfig) -> pa.Table:
    """Sample each shard's slot count per source, and fill those slots with the source's next draws."""
    group = group.sort_by([("source_no", "ascending"), ("draw", "ascending")])
    first_shard = group["first_shard"][0].as_py()
    _, cursors, quotas = np.unique(
        group["source_no"], return_index=True, return_counts=True
    )
    rng = np.random.default_rng([config.seed, 1, first_shard])
    shard_sizes = [
        min(config.shard_blocks, len(group) - start)
        for start in range(0, len(group), config.shard_blocks)
    ]
    shards = []
    for shard, counts in enumerate(draw_counts(quotas, shard_sizes, rng), first_shard):
        row_indexes = np.repeat(
            cursors - lengths_to_offsets(counts)[:-1], counts
        ) + np.arange(counts.sum())
        slot_columns = {
            "shard": np.full(len(row_indexes), shard),
            "slot": rng.permutation(len(row_indexes)),
        }
        shards.append(
            pa.record_batch(
                slot_columns | _draws_to_blocks(group.take(row_indexes), config)
            )
        )
        cursors += counts
    return pa.Table.from_batches(shards)


def _draws_to_blocks(draws: pa.Table, config: MixConfig) -> dict[str, np.ndarray]:
    """Map each draw to an epoch, block and word count in its source. A partial block is last in its epoch."""
    sources, sizes, target_words = (
        draws[name].to_numpy() for name in ("source_no", "source_size", "to_give")
    )
    length = config.block_words
    epochs, ranks = np.divmod(draws["draw"].to_numpy(), -(-sizes // length))
    keys = _hash64((sources << 32 | epochs).astype(np.uint64)) + config.seed
    blocks = ranks.copy()
    is_full = ranks < sizes // length
    blocks[is_full] = permute_indexes(
        ranks[is_full], sizes[is_full] // length, keys[is_full]
    )
    remaining_words = np.minimum(sizes, target_words - epochs * sizes) - ranks * length
    return {
        "source_no": sources,
        "epoch": epochs,
        "block": blocks,
        "n_words": np.minimum(remaining_words, length),
    }


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _MAX_BATCH_BYTES):
        yield pa.record_batch(
            {"doc": batch["doc"], "size": np.diff(split_words(batch["text"])[1])}
        )


def _with_source_offsets(
    doc_sizes: DataFrame, sources: SizedDataFrame, seed: int
) -> DataFrame:
    """Add each row's ``offset`` within its source, using a two-level prefix sum across and within hash ranges."""
    source_lookup = sources.select(F.struct("source").alias("name"), "source_no")
    range_bits = settings.get_hot_key_split_count(doc_sizes.sparkSession).bit_length()
    ranked = doc_sizes.withColumns(
        {"name": F.struct("doc.source"), "rank": F.xxhash64(*_ROW_KEY, F.lit(seed))}
    )
    ranked = lookup_join(ranked, source_lookup, ["name"]).withColumn(
        "range", F.shiftright("rank", 64 - range_bits)
    )

    ranges = ranked.groupBy("source_no", "range").agg(F.sum("size").alias("size"))
    range_offset = F.sum("size").over(
        Window.partitionBy("source_no").orderBy("range")
    ) - F.col("size")
    local_offset = F.sum("size").over(
        Window.partitionBy("source_no", "range").orderBy("rank", *_ROW_KEY)
    ) - F.col("size")
    joined = ranked.join(
        ranges.select("source_no", "range", range_offset.alias("before")),
        ["source_no", "range"],
    )
    return joined.select(
        *_ROW_KEY, "source_no", "size", (F.col("before") + local_offset).alias("offset")
    )
