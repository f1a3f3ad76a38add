"""Exact byte-level substring deduplication: remove every long passage that occurs more than once in a corpus.

The suffix index reports the anchors whose prefix also occurs elsewhere. Only windows that selected such an
anchor can be duplicates. Together they form the anchor's *segment*, and segments with the same prefix are
compared to rule out the unique windows. Searching for unique windows keeps large groups cheap: identical
segments are aggregated into one row with a count, and no results have to be joined back to them.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rootline.llm.batches import (
    get_text_buffers,
    intervals_to_mask,
    split_batches,
    find_true_runs,
)
from rootline.llm.documents import doc_id, document_key, text_or_empty
from rootline.llm.scratch import stored
from rootline.llm.suffix_index import MIN_LENGTH, SuffixSampler, SuffixIndex
from rootline.plans.checkpoints import checkpoint, new_scratch_path
from rootline.plans.joins import lookup_join

MAX_COMPARED = 512

_MAX_BATCH_BYTES = 1 << 20
_SEGMENTS_PER_CHUNK = 20_000
_CELLS_PER_SPLIT = 6


def remove_repeated_passages(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    n_batches: int = 3,
    most_compared: int = MAX_COMPARED,
) -> DataFrame:
    """Index all documents in ``n_batches`` batches and return the result of ``remove_indexed_repeats``."""
    index = SuffixIndex(
        docs.sparkSession,
        new_scratch_path(docs.sparkSession, "suffix-index"),
        min_length,
    )
    for batch in range(n_batches):
        index.add(docs.where(F.pmod(F.xxhash64(doc_id()), F.lit(n_batches)) == batch))
    return remove_indexed_repeats(docs, index, most_compared)


def remove_indexed_repeats(
    docs: DataFrame, index: SuffixIndex, most_compared: int = MAX_COMPARED
) -> DataFrame:
    """Remove every byte covered by a duplicated window. ``docs`` must be the full set of indexed documents.

    Returns ``doc_id``, ``n_bytes``, the removed ``spans`` (``start``, ``end``; maximal runs of UTF-8 bytes)
    and the ``kept`` bytes, which may be cut mid-character. All occurrences are removed, including the first
    and those in duplicate rows, and a passage may repeat within one text, even overlapping itself. A null
    text is treated as empty, and texts shorter than a window are unchanged. There is one output row per input
    row, regardless of length or id, so empty input returns no rows. Other columns are ignored.

    A task compares at most ``most_compared`` segments at a time. Larger groups are split, never skipped.
    """
    sampling = index.sampling
    matched = (
        index.matches()
        .groupBy(F.struct("doc_id").alias("id"))
        .agg(F.collect_set("offset").alias("matched"))
    )
    texts = docs.select(
        F.struct(doc_id()).alias("id"),
        document_key(),
        text_or_empty().cast("binary").alias("text"),
    )
    schema = f"{texts.select('doc').schema.toDDL()}, start INT, end INT, lead INT, body BINARY"
    segments = (
        texts.join(matched, "id")
        .drop("id")
        .mapInArrow(partial(_extract_segments, sampling=sampling), schema)
    )
    segments = stored(segments, "stretches")

    candidates = segments.select("doc", "start", "end").dropna(subset="end")
    unique = _find_unique_windows(segments, sampling, most_compared)
    runs = candidates.withColumn("is_unique", F.lit(False)).unionByName(
        unique.withColumn("is_unique", F.lit(True))
    )
    runs = runs.groupBy("doc").agg(
        F.collect_set(F.struct("start", "end", "is_unique")).alias("runs")
    )
    return (
        texts.join(runs, "doc", "left")
        .select("doc.doc_id", "text", "runs")
        .mapInArrow(
            partial(_remove_spans, min_length=sampling.min_length),
            "doc_id BIGINT, n_bytes BIGINT, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept BINARY",
        )
    )


def _extract_segments(
    batches: Iterator[pa.RecordBatch], sampling: SuffixSampler
) -> Iterator[pa.RecordBatch]:
    """Yield a segment per matched anchor: ``body`` spans its windows, and the anchor is at ``start + lead``.

    The first segment in a run of adjacent segments also has ``end``, the exclusive end of the run's window starts.
    """
    for batch in split_batches(batches, _MAX_BATCH_BYTES):
        texts = batch["text"].to_pylist()
        per_text = [
            _matched_ranges(*pair, sampling)
            for pair in zip(texts, batch["matched"], strict=True)
        ]
        ranges = np.column_stack(
            [
                np.repeat(np.arange(len(texts)), list(map(len, per_text))),
                np.concatenate(per_text),
            ]
        )
        # A periodic text has an anchor in every period, so even a single text's output is chunked.
        for chunk_start in range(0, len(ranges), _SEGMENTS_PER_CHUNK):
            chunk = ranges[chunk_start : chunk_start + _SEGMENTS_PER_CHUNK].astype(
                np.int32
            )
            rows, starts, _, leads, ends = chunk.T
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take(rows),
                    "start": starts,
                    "end": pa.array(ends, mask=ends < 0),
                    "lead": leads,
                    "body": [
                        texts[row][start:stop]
                        for row, start, stop in chunk[:, :3].tolist()
                    ],
                }
            )


def _matched_ranges(
    text: bytes, matched: pa.ListScalar, sampling: SuffixSampler
) -> np.ndarray:
    """Return one row per matched anchor: its segment's start and stop offsets, ``lead``, and ``end`` or -1."""
    anchors, bounds = sampling.anchors(np.frombuffer(text, np.uint8))
    offsets = matched.values.to_numpy()
    is_matched = np.zeros(len(text), bool)
    is_matched[offsets[offsets < len(text)]] = True
    anchor_mask = is_matched[anchors]
    ends = np.full(len(anchors), -1)
    run_starts, run_ends = find_true_runs(anchor_mask)
    ends[run_starts] = bounds[run_ends]
    return np.array(
        [bounds[:-1], bounds[1:] + sampling.min_length - 1, anchors - bounds[:-1], ends]
    ).T[anchor_mask]


def _find_unique_windows(
    segments: DataFrame, sampling: SuffixSampler, most_compared: int
) -> DataFrame:
    """Return the runs ``(doc, start, end)`` of start offsets of the segments' windows that occur only once.

    Identical windows start at the same distance from their anchor. When too many distinct segments share a prefix,
    they are split into cells by that distance and regrouped by ``core``, a hash of the longer substring common to
    all windows in a cell. For single-window cells that substring is the whole window, so splitting always terminates.
    """
    pending = segments.withColumn("copies", F.lit(1))
    width = sampling.choices
    results = []
    schema = f"{segments.select('doc').schema.toDDL()}, start INT, end INT"
    while True:
        grouped = _split_into_cells(pending, sampling.min_length, width).groupBy(
            "core", "lead", "body"
        )
        # A segment's document and offset matter only if it has no duplicates.
        doc_key = F.struct(
            F.max("doc.doc_id").alias("doc_id"),
            F.max("doc.text_hash").alias("text_hash"),
        ).alias("doc")
        variants = grouped.agg(
            F.sum("copies").alias("copies"), doc_key, F.max("start").alias("start")
        )
        variants = stored(variants, "variants")
        sizes = variants.groupBy("core").count()
        skewed_keys = checkpoint(
            sizes.where((F.col("count") > most_compared) & F.lit(width > 1)).select(
                "core"
            )
        )

        groups = lookup_join(variants, skewed_keys, ["core"], "left_anti").groupBy(
            "core"
        )
        groups = groups.agg(
            F.collect_list(F.struct("doc", "start", "copies", "body")).alias("members")
        )
        candidates = groups.where(F.array_min("members.copies") == 1)
        results.append(
            stored(
                candidates.mapInArrow(
                    partial(_compare_windows, length=sampling.min_length), schema
                ),
                "unique-windows",
            )
        )
        if not skewed_keys.rows:
            return reduce(DataFrame.unionByName, results)
        pending = lookup_join(variants, skewed_keys, ["core"], "left_semi")
        width = -(-width // _CELLS_PER_SPLIT)


def _split_into_cells(segments: DataFrame, length: int, width: int) -> DataFrame:
    """Split segments so each part's window-to-anchor distances fall in one ``[cell * width, (cell + 1) * width)``."""
    last_lead = F.expr(f"lead - octet_length(body) + {length}")
    cells = segments.withColumn("last_lead", last_lead).selectExpr(
        "*",
        f"explode(sequence(int(last_lead DIV {width}), int(lead DIV {width}))) AS cell",
    )
    with_bounds = cells.selectExpr(
        "*",
        f"greatest(lead - (cell + 1) * {width} + 1, 0) AS skipped",
        f"lead - greatest(cell * {width}, last_lead) AS last",
    )
    return with_bounds.selectExpr(
        f"xxhash64(cell, substring(body, lead - cell * {width} + 1, {length - width + 1})) AS core",
        "lead - skipped AS lead",
        f"substring(body, skipped + 1, last - skipped + {length}) AS body",
        "doc",
        "start + skipped AS start",
        "copies",
    )


def _compare_windows(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch["members"].flatten()
        bodies, copies, starts = (
            members.field(name) for name in ("body", "copies", "start")
        )
        copies = copies.to_numpy()
        starts = starts.to_numpy()
        runs, group_start = [], 0
        for size in batch["members"].value_lengths().to_pylist():
            group = bodies.slice(group_start, size).to_pylist()
            windows = [
                [
                    body[offset : offset + length]
                    for offset in range(len(body) - length + 1)
                ]
                for body in group
            ]
            counts = Counter(chain.from_iterable(windows))
            for row, row_windows in enumerate(windows, group_start):
                if copies[row] == 1:
                    run_starts, run_ends = find_true_runs(
                        np.fromiter(
                            map(counts.get, row_windows), np.int64, len(row_windows)
                        )
                        == 1
                    )
                    runs += zip(
                        repeat(row), starts[row] + run_starts, starts[row] + run_ends
                    )
            group_start += size
        rows, run_starts, run_ends = np.array(runs, np.int32).reshape(-1, 3).T
        yield pa.record_batch(
            {
                "doc": members.field("doc").take(rows),
                "start": run_starts,
                "end": run_ends,
            }
        )


def _remove_spans(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _MAX_BATCH_BYTES):
        data, offsets = get_text_buffers(batch["text"])
        # Pad each text by one position so that spans from adjacent texts do not merge.
        padded = offsets + np.arange(len(offsets))
        runs, shifts = batch["runs"].flatten(), np.repeat(
            padded[:-1], batch["runs"].value_lengths().fill_null(0)
        )
        starts, ends = (
            runs.field(name).to_numpy() + shifts for name in ("start", "end")
        )
        is_unique = runs.field("is_unique").to_numpy(zero_copy_only=False)
        is_repeated = intervals_to_mask(starts, ends, padded[-1]) & ~intervals_to_mask(
            starts[is_unique], ends[is_unique], padded[-1]
        )
        starts, ends = find_true_runs(is_repeated)
        is_removed = intervals_to_mask(starts, ends + min_length - 1, padded[-1])

        starts, ends = find_true_runs(is_removed)
        span_offsets = np.searchsorted(starts, padded)
        shifts = np.repeat(padded[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - shifts, ends - shifts], ["start", "end"]
        )
        retained_offsets = (
            offsets - np.append(0, np.cumsum(ends - starts))[span_offsets]
        )
        retained_bytes = data[~np.delete(is_removed, padded[1:] - 1)]
        buffers = [
            None,
            pa.py_buffer(retained_offsets.astype(np.int32)),
            pa.py_buffer(retained_bytes),
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
                "kept": pa.Array.from_buffers(pa.binary(), len(batch), buffers),
            }
        )
