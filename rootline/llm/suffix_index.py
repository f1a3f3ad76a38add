"""An incremental index of sparse suffix arrays that finds candidates for long repeated substrings.

Only suffixes that start at *anchors* are indexed. Each window of ``min_length`` bytes selects one anchor
based on its content (a minimizer), so identical windows select matching suffixes and adjacent windows
usually share an anchor. Suffixes are sorted by a fixed-length prefix, stored in the ``head`` column.

The index follows the logarithmic method (Bentley and Saxe, 1980). Each new batch gets its own suffix array,
which is merge-joined with each existing level. Levels that cover the same number of batches are then merged,
so there are at most log2(batches) + 1 levels and a suffix is rewritten at most that many times.
Levels are bucketed and sorted by ``head``, so neither joins nor merges shuffle them.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rootline.llm.batches import get_text_buffers, eight_byte_windows, split_batches
from rootline.llm.documents import doc_id, text_or_empty
from rootline.llm.scratch import frugally, stored
from rootline.plans import settings
from rootline.plans.checkpoints import new_scratch_path
from rootline.sinks.folders import NumberedDirectories

MIN_LENGTH = 200

_MAX_HEAD_LENGTH = 32
_WINDOWS_PER_CHUNK = 1 << 16
_MAX_BATCH_BYTES = 1 << 22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(2**32 - 1)
# A level has one row per distinct prefix. A null offset marks a prefix that is known to be duplicated.
_LEVEL_SCHEMA = "head BINARY, doc_id BIGINT, offset INT"


@dataclass(frozen=True)
class SuffixSampler:
    """Selects the suffixes to index so that every repeated substring of ``min_length`` bytes is found."""

    min_length: int = MIN_LENGTH

    def __post_init__(self) -> None:
        if self.min_length < 8:
            raise ValueError("min_length must be at least 8")

    @property
    def head_bytes(self) -> int:
        """The length in bytes of the prefix that suffixes are sorted by."""
        return max(8, min(_MAX_HEAD_LENGTH, self.min_length // 2))

    @property
    def choices(self) -> int:
        """The number of positions in a window at which a full prefix fits."""
        return self.min_length - self.head_bytes + 1

    def anchors(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's anchors in ascending order and the bounds of the window starts that select each one."""
        n_windows = max(0, len(text) - self.min_length + 1)
        minimizers = np.empty(n_windows, np.int32)
        for start in range(0, n_windows, _WINDOWS_PER_CHUNK):
            n_positions = min(_WINDOWS_PER_CHUNK, n_windows - start) + self.choices - 1
            ranks = (
                eight_byte_windows(text[start : start + n_positions + 7])
                * _HASH_MULTIPLIER
                & ~_POSITION_MASK
            )
            ranks |= np.arange(start, start + n_positions, dtype=np.uint64)
            width = 1
            while width < self.choices:
                step = min(width, self.choices - width)
                ranks = np.minimum(ranks[:-step], ranks[step:])
                width = width + step
            minimizers[start : start + len(ranks)] = ranks & _POSITION_MASK
        is_boundary = np.ones(n_windows + 1, bool)
        is_boundary[1:-1] = minimizers[1:] != minimizers[:-1]
        bounds = np.flatnonzero(is_boundary)
        return minimizers[bounds[:-1]], bounds


class SuffixIndex:
    """A directory-backed index in which ``batch=N`` holds the level ending at batch N and that batch's new matches.

    Batches are committed atomically, and only one writer is supported at a time. The first batch fixes
    ``min_length`` and the number of buckets, which defaults to the number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        min_length: int = MIN_LENGTH,
        n_buckets: int | None = None,
    ):
        self.spark = spark
        self.sampling = SuffixSampler(min_length)
        self._batches = NumberedDirectories(spark, root, "batch")
        self._n_buckets = n_buckets or settings.shuffle_partitions(spark)
        if self._batches.numbers():
            metadata = spark.read.json(f"{self._batches.path(0)}/shape").first()
            if metadata["min_length"] != min_length:
                raise ValueError(
                    f"The index at {root} is for repeats of {metadata['min_length']} bytes"
                )
            self._n_buckets = metadata["n_buckets"]

    def levels(self) -> list[range]:
        """Return each level's batch range, oldest first. Level sizes correspond to the set bits of the batch count."""
        n_batches = len(self._batches.numbers())
        bounds = sorted(
            {n_batches >> bit << bit for bit in range(n_batches.bit_length() + 1)}
        )
        return [range(start, end) for start, end in pairwise(bounds)]

    def add(self, docs: DataFrame) -> None:
        """Index a batch and record each new or existing suffix that newly shares its prefix with another."""
        levels = {
            batch_ids: self._open(f"{self._batches.path(batch_ids[-1])}/level")
            for batch_ids in self.levels()
        }
        batch_id = sum(map(len, levels))
        texts = docs.select(doc_id(), text_or_empty().alias("text"))
        suffixes = stored(
            texts.mapInArrow(
                partial(_sample_suffixes, sampling=self.sampling), _LEVEL_SCHEMA
            ),
            "suffixes",
        )
        suffix_array = self._sorted(suffixes)

        matches = suffixes.drop("head").exceptAll(
            suffix_array.drop("head").dropna(subset="offset")
        )
        for level in levels.values():
            matches = matches.unionByName(_find_new_matches(suffix_array, level))
        merged, merged_size = suffix_array, 1
        for batch_ids in reversed(levels):
            if len(batch_ids) == merged_size:
                merged = _merge_levels(merged, levels[batch_ids])
                merged_size = 2 * merged_size

        outputs = {"matches": matches, "level": partial(self._write, merged)}
        if not batch_id:
            metadata_query = f"SELECT {self.sampling.min_length} AS min_length, {self._n_buckets} AS n_buckets"
            outputs["shape"] = self.spark.sql(metadata_query).write.json
        with frugally(self.spark):
            self._batches.write(batch_id, outputs)

    def matches(self) -> DataFrame:
        """Return ``(doc_id, offset)`` for each indexed suffix with a duplicate prefix. Requires at least one batch."""
        paths = [
            f"{self._batches.path(batch_id)}/matches"
            for batch_id in self._batches.numbers()
        ]
        if not paths:
            raise ValueError(
                f"The index has no batch yet: {self._batches.path(0)} is missing"
            )
        return self.spark.read.schema("doc_id BIGINT, offset INT").parquet(*paths)

    def _sorted(self, suffixes: DataFrame) -> DataFrame:
        """Build a batch's suffix array. Duplicate prefixes are aggregated before the shuffle to avoid skew."""
        path = new_scratch_path(self.spark, "suffix-array")
        with frugally(self.spark):
            self._write(
                _deduplicate_heads(suffixes).repartition(self._n_buckets, "head"), path
            )
        return self._open(path)

    def _write(self, level: DataFrame, path: str) -> None:
        table = f"suffix_level_{uuid.uuid4().hex}"
        writer = level.write.bucketBy(self._n_buckets, "head").sortBy("head")
        writer.saveAsTable(table, "parquet", path=path, compression="zstd")
        self.spark.sql(f"DROP TABLE {table}")

    def _open(self, path: str) -> DataFrame:
        """Read a level as a bucketed table.

        Bucketing can only be declared in a catalog, so this uses a short-lived external table.
        Dropping the table leaves its files in place.
        """
        table = f"suffix_level_{uuid.uuid4().hex}"
        bucket_spec = (
            f"CLUSTERED BY (head) SORTED BY (head) INTO {self._n_buckets} BUCKETS"
        )
        self.spark.sql(
            f"CREATE TABLE {table} ({_LEVEL_SCHEMA}) USING parquet {bucket_spec} LOCATION {{path}}",
            path=path,
        )
        level = self.spark.table(table)
        self.spark.sql(f"DROP TABLE {table}")
        return level


def _sample_suffixes(
    batches: Iterator[pa.RecordBatch], sampling: SuffixSampler
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _MAX_BATCH_BYTES):
        data, text_offsets = get_text_buffers(batch["text"])
        anchors = [
            sampling.anchors(data[start:end])[0]
            for start, end in pairwise(text_offsets)
        ]
        rows = np.repeat(np.arange(len(batch)), list(map(len, anchors)))
        offsets = np.concatenate(anchors)
        if len(rows):
            prefixes = sliding_window_view(data, sampling.head_bytes)[
                text_offsets[rows] + offsets
            ]
            prefixes = pa.Array.from_buffers(
                pa.binary(sampling.head_bytes),
                len(rows),
                [None, pa.py_buffer(prefixes)],
            )
            doc_ids = batch["doc_id"].take(rows)
            yield pa.record_batch(
                {
                    "head": prefixes.cast(pa.binary()),
                    "doc_id": doc_ids,
                    "offset": offsets,
                }
            )


def _deduplicate_heads(suffixes: DataFrame) -> DataFrame:
    is_unique = F.count("*") == 1
    return suffixes.groupBy("head").agg(
        *(F.when(is_unique, F.max(name)).alias(name) for name in ("doc_id", "offset"))
    )


def _join_levels(newer: DataFrame, older: DataFrame, how: str) -> DataFrame:
    """Sort-merge join two bucketed levels on ``head``, returning each prefix's ``new`` and ``old`` location."""
    location = F.struct("doc_id", "offset")
    new = newer.select("head", location.alias("new"))
    old = older.select("head", location.alias("old"))
    return new.join(old.hint("merge"), "head", how)


def _find_new_matches(suffix_array: DataFrame, level: DataFrame) -> DataFrame:
    """Return the previously unmatched suffixes from either side whose prefix occurs on both sides."""
    return (
        _join_levels(suffix_array, level, "inner")
        .select(F.inline(F.array("new", "old")))
        .dropna(subset="offset")
    )


def _merge_levels(newer: DataFrame, older: DataFrame) -> DataFrame:
    """Merge the prefixes of two levels into one level with the same bucketing."""
    unique_location = F.when(
        F.col("new").isNull() | F.col("old").isNull(), F.coalesce("new", "old")
    )
    return (
        _join_levels(newer, older, "full")
        .select("head", unique_location.alias("place"))
        .select("head", "place.*")
    )
