"""Tests that repeated passages and near duplicates are found regardless of partitioning and batching."""

from collections import defaultdict
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from rootline.llm import simhash
from rootline.llm.components import connected_components
from rootline.llm.repeats import remove_indexed_repeats, remove_repeated_passages
from rootline.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from rootline.llm.suffix_index import SuffixSampler, SuffixIndex
from rootline.plans import settings
from tests.comparison import sort_rows, rows_of
from tests.conftest import session_settings
from tests.llm import brute_force
from tests.llm.corpora import documents, edge_case_rows, generate_text


def collect_digests(deduplicated_df):
    def digest(doc_id, n_bytes, spans, retained):
        return (
            doc_id,
            n_bytes,
            sum(end - start for start, end in spans),
            len(spans),
            sha256(retained).hexdigest(),
        )

    return sort_rows(digest(*row) for row in deduplicated_df.collect())


def test_identical_windows_select_same_anchor():
    sampler = SuffixSampler(40)
    text = bytes(Random(1).choices(b"aaaaaaaaab", k=150_000))
    anchors, bounds = sampler.anchors(np.frombuffer(text, np.uint8))
    anchor_offsets = defaultdict(set)
    for start, anchor in enumerate(np.repeat(anchors, np.diff(bounds))):
        anchor_offsets[text[start : start + 40]].add(anchor - start)
    assert bounds[-1] == len(text) - 39
    assert all(
        len(offsets) == 1 and 0 <= min(offsets) < sampler.choices
        for offsets in anchor_offsets.values()
    )


def test_splitting_large_prefix_groups_matches_brute_force(spark):
    random = Random(2)
    rows = [
        (n, "".join(random.choices("aaab", k=random.randint(0, 300))))
        for n in range(60)
    ]
    deduplicated_df = remove_repeated_passages(
        documents(spark, rows), min_length=24, n_batches=1, most_compared=2
    )
    assert collect_digests(deduplicated_df) == sort_rows(
        brute_force.repeat_digests(rows, 24)
    )


def test_incremental_index_merges_equal_sized_levels(spark, tmp_path):
    random = Random(3)
    shared = generate_text(random, 100)
    rows = [
        (
            n,
            f"{generate_text(random, 40)}<{n}{shared[n % 2 * 250 :][: 199 + n % 2]}{n}>",
        )
        for n in range(5)
    ]
    level_sizes = []
    for row in rows:
        index = SuffixIndex(spark, str(tmp_path), n_buckets=2 + row[0])
        index.add(documents(spark, [row]))
        level_sizes.append([len(level) for level in index.levels()])
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]
    actual = collect_digests(remove_indexed_repeats(documents(spark, rows), index))
    assert actual == sort_rows(brute_force.repeat_digests(rows))
    assert [row[2] for row in actual] == [0, 200, 0, 200, 0]
    with pytest.raises(ValueError, match="200 bytes"):
        SuffixIndex(spark, str(tmp_path), min_length=100)


@pytest.mark.parametrize("max_distance", [1, 2, 3, 4])
def test_links_exactly_the_fingerprints_within_max_distance(spark, max_distance):
    random, fingerprints = Random(4), [0, 2**64 - 1]
    for _ in range(250):
        flip_mask = sum(
            1 << bit
            for bit in random.sample(range(64), random.choice([1, 2, 3, 3, 4, 5, 30]))
        )
        fingerprints.append(random.choice(fingerprints) ^ flip_mask)
    signed = [(value - 2**64 * (value >> 63),) for value in set(fingerprints)]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "501"}
    ):
        edges = link_fingerprints(
            spark.createDataFrame(signed, "fingerprint BIGINT"), max_distance
        )
        groups = (
            connected_components(edges)
            .groupBy("top")
            .agg({"id": "collect_list"})
            .collect()
        )
    expected = {
        group
        for group in brute_force.components(fingerprints, max_distance).values()
        if len(group) > 1
    }
    assert {
        frozenset(value % 2**64 for value in members) for _, members in groups
    } == expected


@pytest.mark.usefixtures("large_data_plans")
def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = Random(5).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, n) for n in range(100, 300)),
        (900, 900),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a BIGINT, b BIGINT")
    )
    assert rows_of(components_df) == [(n, 0) for n in range(60)] + [
        (n, 100) for n in (*range(100, 300), 500)
    ]


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    docs = documents(spark, edge_case_rows())
    fingerprints = [brute_force.simhash(row[1]) for row in edge_case_rows()]
    actual = rows_of(drop_near_duplicates(docs))
    groups = brute_force.components(fingerprints)
    assert set(actual) <= set(rows_of(docs))
    assert (
        len(actual)
        == len({groups[brute_force.simhash(row[1])] for row in actual})
        == len(set(groups.values()))
    )
    assert {row[0] for row in actual} == {
        row[2] for row in brute_force.near_duplicates(edge_case_rows())
    }


@pytest.mark.parametrize(
    ("max_distance", "n_bits"), [(1, 11), (2, 16), (3, 20), (4, 24)]
)
def test_large_bucket_components_match_all_pairs_comparison(max_distance, n_bits):
    random = Random(max_distance)
    bits = [63, *random.sample(range(63), n_bits - 1)]
    sizes = [1, 3, 400, 9, 8, 2, 150]
    buckets = [
        sorted({sum(random.getrandbits(1) << bit for bit in bits) for _ in range(size)})
        for size in sizes
    ]
    fingerprints = np.array(
        [value for bucket in buckets for value in bucket], np.uint64
    ).view(np.int64)
    rows = pa.table(
        {
            "variant": np.repeat(range(len(buckets)), list(map(len, buckets))),
            "fingerprint": fingerprints,
        }
    )

    def merge_overlapping(groups):
        components = {}
        for group in groups:
            component = frozenset(group).union(
                *(components.get(member, ()) for member in group)
            )
            components |= dict.fromkeys(component, component)
        return {component for component in components.values() if len(component) > 1}

    batches = simhash._verify_collisions(
        iter(rows.to_batches(100)), max_distance, most_compared=8
    )
    edges = [
        (edge["a"] % 2**64, edge["b"] % 2**64)
        for batch in batches
        for edge in batch.to_pylist()
    ]
    expected = merge_overlapping(
        group
        for bucket in buckets
        for group in set(brute_force.components(bucket, max_distance).values())
    )
    assert merge_overlapping(edges) == expected and len(expected) > 5
    assert all((a ^ b).bit_count() <= max_distance for a, b in edges)


def test_dense_bucket_needs_fewer_comparisons_than_fingerprints():
    fingerprints = np.arange(1 << 15)
    candidates = simhash._candidate_pairs(
        np.zeros_like(fingerprints), fingerprints, 3, simhash.MAX_COMPARED
    )
    assert sum(len(left) for left, _ in candidates) == len(fingerprints) - 1


def test_half_of_variants_cover_all_pairs_within_hamming_distance_three():
    keep_masks, flip_masks = (
        np.array(masks, np.uint64) for masks in simhash._hamming_ball_masks(3)
    )
    assert len(keep_masks) == 100
    for fingerprint in (0, Random(6).getrandbits(64)):
        variants = set(((fingerprint & keep_masks) ^ flip_masks).tolist())
        for diff_mask in simhash._flip_masks([1 << bit for bit in range(64)], 3):
            assert variants.intersection(
                (((fingerprint ^ diff_mask) & keep_masks) ^ flip_masks).tolist()
            )


def shuffled_variants(spark, monkeypatch, fingerprint_expr: str, n_partitions: int):
    """Return the variants of 2,000 fingerprints with their shuffle partition ids."""
    monkeypatch.setattr(type(spark.range(0)), "mapInArrow", lambda df, *_: df)
    conf = {
        "spark.sql.shuffle.partitions": str(n_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, {**conf, settings.HOT_KEY_ROWS: "1000"}):
        variants = link_fingerprints(
            spark.range(2_000).selectExpr(f"{fingerprint_expr} AS fingerprint")
        )
        return variants.selectExpr("*", "spark_partition_id() AS task").toPandas()


def test_partition_fanout_per_fingerprint_is_bounded(spark, monkeypatch):
    variants = shuffled_variants(spark, monkeypatch, "xxhash64(id)", 100)
    assert variants.groupby("fingerprint")["task"].nunique().max() <= 25


def test_shared_low_bits_do_not_cause_partition_skew(spark, monkeypatch):
    variants = shuffled_variants(
        spark,
        monkeypatch,
        "if(id % 5 = 0, shiftleft(xxhash64(id), 34), xxhash64(id))",
        100,
    )
    partition_sizes = variants["task"].value_counts()
    assert partition_sizes.max() < 2 * partition_sizes.mean()
    assert variants.groupby("variant")["task"].nunique().max() == 1


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(None, None), (1, ""), (1, ""), (2, "a b c d"), (2, "e f g"), (3, "A b c d")],
    ],
)
def test_find_near_duplicates_handles_empty_null_and_duplicate_rows(spark, rows):
    assert rows_of(
        find_near_duplicates(documents(spark, rows)).select("doc_id", "component_id")
    ) == sort_rows((row[0], row[2]) for row in brute_force.near_duplicates(rows))
