"""Finding and removing benchmark passages in training documents, with built-in functions only.

The hashes of the benchmark's word windows are broadcast as a set. Every window of every document is
probed against it where the document is read, so only the few that collide are ever shuffled. Those
are then compared word for word, which makes the result exact.
"""

from collections.abc import Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rootline.llm.documents import (
    ascii_lower,
    document_key,
    label,
    pack_documents,
    text_or_empty,
    unpack_with_text,
    exclude_documents,
    extract_words,
)
from rootline.llm.scratch import stored
from rootline.plans.checkpoints import checkpoint
from rootline.plans.joins import lookup_join

WINDOW = 13
PERCENT = 5
HASHES_PER_PASS = 4_000_000

# Words are parted by every ASCII character that is neither a letter nor a digit.
_SEPARATOR_CHARS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = f"[^{_SEPARATOR_CHARS}]+"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    percent: int = PERCENT,
    hashes_per_pass: int = HASHES_PER_PASS,
) -> DataFrame:
    """Report for every row how much of it repeats the ``(item_id, text)`` rows of a benchmark.

    Words are compared without ASCII case and punctuation. A word is hit if it lies in ``window``
    consecutive words of an item, or in the whole of a shorter item. Returns ``doc_id``, ``n_words``,
    ``n_hit``, the hit ``spans`` as half-open ranges of word numbers, the ``item_ids`` as sorted strings,
    whether at least ``percent`` of the words are hit (``contaminated``), and the key ``doc``.

    A null or empty text has no words, be it a document's or an item's. An item with a null id hits words
    but is not listed, and repeated items count once. At most about ``hashes_per_pass`` hashes are
    broadcast at a time; a larger benchmark takes several passes over the documents. Long texts are
    scanned whole, repeated rows are each reported, other columns are ignored, and no rows give none.
    """
    items = benchmark.select(label("item_id"), _normalized_words()).where(
        F.size("words") > 0
    )
    item_windows = _explode_ngrams(
        items.withColumn("length", F.least(F.size("words"), F.lit(window)))
    )
    grams = checkpoint(
        item_windows.select("hash", "gram", "item_id").distinct(),
        lengths="collect_set(size(gram))",
    )
    lengths = sorted(grams.metrics["lengths"]) or [window]

    n_passes = max(1, ceil(grams.rows / hashes_per_pass))
    hashes = grams.df.select("hash").distinct()
    passes = [
        _probe_hashes(docs, hashes.where(F.pmod("hash", F.lit(n_passes)) == n), lengths)
        for n in range(n_passes)
    ]
    suspects = reduce(DataFrame.union, passes).where(F.col("gram").isNotNull())
    hits = lookup_join(suspects, grams.select("gram", "item_id"), ["gram"], "inner")

    report = (
        passes[0]
        .where("is_first")
        .select("doc", "n_words")
        .join(_aggregate_hits_by_document(hits), "doc", "left")
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    return report.select(
        "doc.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))).alias(
            "contaminated"
        ),
        "doc",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, percent: int = PERCENT
) -> DataFrame:
    """The rows that ``find_contamination`` does not call contaminated, unchanged."""
    return exclude_documents(
        docs, find_contamination(docs, benchmark, window, percent).where("contaminated")
    )


def remove_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """All rows, less each hit word and the separators after it. Texts without a hit, null ones too, stay as is."""
    found = (
        find_contamination(docs, benchmark, window)
        .where("n_hit > 0")
        .select("doc", "spans")
        .distinct()
    )
    rows = pack_documents(docs).join(found, "doc", "left")
    # Piece 0 is what stands before the first word, so word n is piece n + 1.
    pieces = extract_words(
        F.concat(F.lit(" "), "row.text"),
        f"^[{_SEPARATOR_CHARS}]+|{_WORD_PATTERN}[{_SEPARATOR_CHARS}]*",
    )
    rows = rows.withColumn("pieces", F.when(F.col("spans").isNotNull(), pieces))
    firsts = F.concat(F.array(F.lit(-1)), "spans.end")
    ends = F.concat("spans.start", F.array(F.size("pieces") - 1))
    kept = F.flatten(
        F.zip_with(
            firsts, ends, lambda first, end: F.slice("pieces", first + 2, end - first)
        )
    )
    return unpack_with_text(
        rows, F.coalesce(F.substr(F.array_join(kept, ""), F.lit(2)), "row.text")
    )


def _normalized_words() -> Column:
    return extract_words(ascii_lower(text_or_empty()), _WORD_PATTERN).alias("words")


def _explode_ngrams(rows: DataFrame) -> DataFrame:
    """Add every ``gram`` of ``length`` of the ``words``, with its ``start`` and ``hash``; one if they are fewer."""
    starts = F.sequence(
        F.lit(0), F.greatest(F.size("words") - F.col("length"), F.lit(0))
    )
    sliced = rows.withColumn("start", F.explode(starts)).withColumn(
        "gram", F.expr("slice(words, start + 1, length)")
    )
    return sliced.withColumn("hash", F.xxhash64("gram"))


def _probe_hashes(
    docs: DataFrame, hashes: DataFrame, lengths: Sequence[int]
) -> DataFrame:
    """The windows whose hash is in the set, and each row's first window, which stands for the row.

    Only the former have a ``gram``.
    """
    worded = docs.select(document_key(), _normalized_words()).withColumn(
        "length", F.explode(F.lit(list(lengths)))
    )
    probed = _explode_ngrams(worded).join(
        F.broadcast(hashes.withColumn("is_suspect", F.lit(True))), "hash", "left"
    )
    is_first = (F.col("start") == 0) & (F.col("length") == lengths[0])
    found = probed.where(is_first | F.col("is_suspect")).select(
        "doc",
        F.size("words").cast("bigint").alias("n_words"),
        is_first.alias("is_first"),
        "start",
        F.when(F.col("is_suspect"), F.col("gram")).alias("gram"),
    )
    return stored(found, "benchmark-suspects")


def _aggregate_hits_by_document(hits: DataFrame) -> DataFrame:
    """Merge each document's verified windows into ``spans``, with ``n_hit`` and ``item_ids``."""
    by_start = hits.groupBy("doc", "start").agg(
        (F.col("start") + F.max(F.size("gram"))).alias("end"),
        F.collect_set("item_id").alias("item_ids"),
    )
    in_order = Window.partitionBy("doc").orderBy("start")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opened = by_start.withColumn(
        "opens", F.when(F.col("start") > F.coalesce(reached, F.lit(-1)), F.col("start"))
    )
    all_items = F.sort_array(
        F.array_distinct(F.flatten(F.collect_set("item_ids")))
    ).alias("item_ids")
    spans = opened.withColumn("start", F.max("opens").over(in_order)).groupBy(
        "doc", "start"
    )
    return (
        spans.agg(F.max("end").alias("end"), all_items)
        .groupBy("doc")
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
            all_items,
        )
    )
