"""Near-duplicate detection with SimHash (Charikar, 2002) and a meet-in-the-middle Hamming search.

Two fingerprints within Hamming distance ``2r`` share a variant within distance ``r`` of both. Each
distinct fingerprint therefore emits its Hamming ball of half the radius, the variants are shuffled, and
colliding fingerprints are compared. An odd radius leaves one extra bit. Rounding up would make the ball
thirty times larger, so it is instead emitted four times, each with one quarter of the bits masked. One
quarter contains the lowest differing bit, so no pair is missed and only the bits above it need flipping.

Variants are partitioned by their low bits, which few flips affect. Most of a ball therefore lands in the
same partition and compresses well, regardless of the number of partitions.

A large cluster of near duplicates produces a few hot variants. For those, a second meet-in-the-middle
search within the task replaces pairwise comparison, keeping the work linear in the number of fingerprints.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rootline.llm.batches import find_true_runs
from rootline.llm.components import connected_components
from rootline.llm.documents import (
    ascii_lower,
    document_key,
    explode_copies,
    pack_documents,
    text_or_empty,
    exclude_documents,
    extract_words,
)
from rootline.llm.scratch import stored
from rootline.plans import settings
from rootline.plans.joins import salted_join
from rootline.plans.skew import find_hot_keys

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_COMPARED = 1_024

_BITS = 64
_MASKED_BITS = 16
_BUCKETS_PER_PARTITION = 1_024

_Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``(doc, fingerprint, copies)`` for each distinct id and text.

    A bit is set if it is set in the XXH64 of more than half the word shingles, so a tie gives 0. A text
    shorter than ``shingle_words`` is a single shingle, and a text with no words has fingerprint 0.
    """
    tokenized = docs.select(
        document_key(), extract_words(ascii_lower(text_or_empty())).alias("words")
    )
    starts = F.expr(
        f"explode(sequence(0, greatest(size(words) - {shingle_words}, 0)))"
    ).alias("start")
    shingle = ", ".join(f"get(words, start + {n})" for n in range(shingle_words))
    hashed = tokenized.select("doc.*", "words", starts).selectExpr(
        "doc_id",
        "text_hash",
        "start",
        f"if(size(words) > 0, xxhash64(concat_ws(' ', {shingle})), 0L) AS h",
    )
    # Each sum packs the counters for two bits into its 32-bit halves. No text is long enough to overflow one.
    low_bits = range(_BITS // 2)
    votes = (
        F.expr(f"sum(shiftright(h, {bit}) & {1 << 32 | 1}) AS votes_{bit}")
        for bit in low_bits
    )
    vote_counts = hashed.groupBy("doc_id", "text_hash").agg(
        F.expr("count(*) DIV 2 AS half"),
        F.expr("count_if(start = 0) AS copies"),
        *votes,
    )
    majority_bits = (
        f"(if(int(votes_{bit} & {2**32 - 1}) > half, {1 << bit}L, 0L)"
        f" | if(shiftright(votes_{bit}, 32) > half, shiftleft(1L, {bit + 32}), 0L))"
        for bit in low_bits
    )
    return vote_counts.selectExpr(
        "struct(doc_id, text_hash) AS doc",
        f"{' | '.join(majority_bits)} AS fingerprint",
        "copies",
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    most_compared: int = MAX_COMPARED,
) -> DataFrame:
    """Return ``(a, b)`` edges that connect every pair of distinct fingerprints within ``max_distance``.

    Each edge is verified. Fingerprints that collide on a variant yield a spanning forest rather than all
    pairs. Groups larger than ``most_compared`` are linked by lookups instead of pairwise comparisons,
    which produces the same connected components.
    """
    keep_masks, flip_masks = _hamming_ball_masks(max_distance)
    exploded = fingerprints.select(
        "fingerprint",
        F.explode(F.sequence(F.lit(0), F.lit(len(keep_masks) - 1))).alias("n"),
    )
    variant = F.expr(
        f"(fingerprint & {_to_sql_array(keep_masks)}[n]) ^ {_to_sql_array(flip_masks)}[n]"
    )
    ordered = (
        _repartition_by_variant(exploded, variant)
        .select(variant.alias("variant"), "fingerprint")
        .sortWithinPartitions("variant")
    )
    verify = partial(
        _verify_collisions, max_distance=max_distance, most_compared=most_compared
    )
    return ordered.mapInArrow(verify, "a BIGINT, b BIGINT")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the connected component.

    There is one row per input row. Null and empty texts have fingerprint 0 and are linked like any other.
    Null ids sort last, so ``component_id`` is null only if every id in the component is null.
    Long texts are hashed in full, other columns are ignored, and empty input gives an empty result.
    """
    members = _assign_components(
        stored(compute_fingerprints(docs, shingle_words), "fingerprints"), max_distance
    )
    return explode_copies(members).select(
        "doc.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one row per component, keeping the row with the smallest id and all its columns."""
    fingerprints = stored(compute_fingerprints(docs, shingle_words), "fingerprints")
    canonical_docs = exclude_documents(
        docs, _assign_components(fingerprints, max_distance).where("doc != first")
    )
    if fingerprints.where("copies > 1").isEmpty():
        return canonical_docs
    return pack_documents(canonical_docs).dropDuplicates(["doc"]).select("row.*")


def _assign_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``first``, the key of the component's canonical document. Only distinct fingerprints are searched."""
    sort_key = F.struct(F.col("doc.doc_id").isNull().alias("has_no_id"), "doc")
    distinct = stored(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("ranked")),
        "distinct-fingerprints",
    )
    # Repartition first, because each fingerprint explodes into hundreds of rows.
    partitioned = distinct.select("fingerprint").repartition(
        settings.shuffle_partitions(fingerprints.sparkSession), "fingerprint"
    )
    edges = link_fingerprints(partitioned, max_distance)
    roots = connected_components(stored(edges, "links")).withColumnRenamed(
        "id", "fingerprint"
    )

    labelled = distinct.join(roots.hint("merge"), "fingerprint", "left")
    labelled = labelled.withColumn("top", F.coalesce("top", "fingerprint"))
    canonical = labelled.groupBy("top").agg(F.min("ranked")["doc"].alias("first"))
    components = salted_join(
        labelled.drop("ranked"),
        canonical.hint("merge"),
        ["top"],
        find_hot_keys(roots, ["top"]),
    )
    return salted_join(
        fingerprints,
        components.hint("merge"),
        ["fingerprint"],
        find_hot_keys(fingerprints, ["fingerprint"]),
    )


def _repartition_by_variant(df: DataFrame, variant: Column) -> DataFrame:
    """Repartition by enough low bits of the variant to balance partitions, or by the full variant for hot keys."""
    n_partitions = settings.shuffle_partitions(df.sparkSession)
    n_bits = _MASKED_BITS + (_BUCKETS_PER_PARTITION * n_partitions).bit_length()
    low_bits = variant.bitwiseAND((1 << n_bits) - 1)
    hot_keys = find_hot_keys(df.select(low_bits.alias("share")), ["share"])
    partition_key = (
        F.when(hot_keys.match([low_bits]), variant).otherwise(low_bits)
        if hot_keys
        else low_bits
    )
    # Without an explicit count, Spark would coalesce partitions by compressed size and each task would sort more rows.
    return df.repartition(n_partitions, partition_key)


def _hamming_ball_masks(max_distance: int) -> tuple[list[int], list[int]]:
    """Return each variant's AND mask (bits to keep) and XOR mask (bits to flip afterwards)."""
    bands = (
        [range(start, start + _MASKED_BITS) for start in range(0, _BITS, _MASKED_BITS)]
        if max_distance % 2
        else [()]
    )
    keep_masks, flip_masks = [], []
    for masked_band in bands:
        bits = [1 << bit for bit in range(_BITS) if bit not in masked_band]
        flips = _flip_masks(bits[min(masked_band, default=0) :], max_distance // 2)
        keep_masks += [sum(bits)] * len(flips)
        flip_masks += flips
    return keep_masks, flip_masks


def _flip_masks(bits: Sequence[int], radius: int) -> list[int]:
    """Return every mask that sets at most ``radius`` of the given bits."""
    return [
        sum(subset)
        for n_flips in range(radius + 1)
        for subset in combinations(bits, n_flips)
    ]


def _to_signed(masks: list[int]) -> np.ndarray:
    return np.array(masks, np.uint64).view(np.int64)


def _to_sql_array(masks: list[int]) -> str:
    return f"array({', '.join(f'{mask}L' for mask in _to_signed(masks))})"


def _verify_collisions(
    batches: Iterator[pa.RecordBatch], max_distance: int, most_compared: int
) -> Iterator[pa.RecordBatch]:
    """Yield verified edges from rows sorted by variant, buffering each batch's last variant until it is complete."""
    variants = fingerprints = np.zeros(0, np.int64)
    for batch in batches:
        variants = np.append(variants, batch["variant"])
        fingerprints = np.append(fingerprints, batch["fingerprint"])
        split = np.searchsorted(variants, variants[-1])
        yield _spanning_links(
            _candidate_pairs(
                variants[:split], fingerprints[:split], max_distance, most_compared
            ),
            max_distance,
        )
        variants = variants[split:]
        fingerprints = fingerprints[split:]
    yield _spanning_links(
        _candidate_pairs(variants, fingerprints, max_distance, most_compared),
        max_distance,
    )


def _candidate_pairs(
    variants: np.ndarray,
    fingerprints: np.ndarray,
    max_distance: int,
    most_compared: int,
) -> _Pairs:
    """Yield pairs that share a variant, by increasing row gap. Oversized groups yield only a spanning forest."""
    has_next = variants[1:] == variants[:-1]
    run_starts, run_ends = find_true_runs(has_next)
    is_oversized = run_ends - run_starts >= most_compared
    for first, last in zip(
        run_starts[is_oversized], run_ends[is_oversized], strict=True
    ):
        has_next[first:last] = False
        group = np.sort(fingerprints[first : last + 1])
        for left, right in _spanning_forest_pairs(
            _meet_in_the_middle_pairs(group, max_distance), len(group)
        ):
            yield group[left], group[right]

    left = np.flatnonzero(has_next)
    for gap in count(1):
        left = left[left + gap < len(variants)]
        left = left[variants[left] == variants[left + gap]]
        if not len(left):
            return
        yield fingerprints[left], fingerprints[left + gap]


def _meet_in_the_middle_pairs(fingerprints: np.ndarray, max_distance: int) -> _Pairs:
    """Yield row index pairs, a bounded number per row, that connect all fingerprints within ``max_distance``.

    Each variant within half the distance (rounded down) maps to one representative row, and every
    fingerprint probes its variants within half the distance (rounded up). Two fingerprints within the
    distance therefore find the same representative.
    """
    varying_mask = int(np.bitwise_or.reduce(fingerprints ^ fingerprints[0]))
    bits = [1 << bit for bit in range(_BITS) if varying_mask >> bit & 1]
    build_masks = _to_signed(_flip_masks(bits, max_distance // 2))
    variants, indices = np.unique(
        fingerprints[:, None] ^ build_masks, return_index=True
    )
    representatives = indices // len(build_masks)
    for probe_mask in _to_signed(_flip_masks(bits, (max_distance + 1) // 2)):
        probes = fingerprints ^ probe_mask
        indices = np.minimum(np.searchsorted(variants, probes), len(variants) - 1)
        matched_rows = np.flatnonzero(variants[indices] == probes)
        yield matched_rows, representatives[indices[matched_rows]]


def _spanning_forest_pairs(pairs: _Pairs, n_rows: int) -> _Pairs:
    """Reduce row index pairs to a spanning forest using a vectorized union-find."""
    roots = np.arange(n_rows)
    for left, right in pairs:
        while (is_disjoint := roots[left] != roots[right]).any():
            left = left[is_disjoint]
            right = right[is_disjoint]
            min_roots, max_roots = np.sort([roots[left], roots[right]], axis=0)
            merged_roots, selected = np.unique(max_roots, return_index=True)
            yield left[selected], right[selected]
            roots[merged_roots] = min_roots[selected]
            while (roots != roots[roots]).any():
                roots = roots[roots]


def _spanning_links(candidates: _Pairs, max_distance: int) -> pa.RecordBatch:
    """Return a spanning forest of the candidate pairs whose Hamming distance is at most ``max_distance``."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    edges = []
    for left, right in candidates:
        is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        for a, b in zip(left[is_match].tolist(), right[is_match].tolist(), strict=True):
            if (root_a := find_root(a)) != (root_b := find_root(b)):
                parents[root_a] = root_b
                edges.append((a, b))
    a, b = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.record_batch({"a": a, "b": b})
