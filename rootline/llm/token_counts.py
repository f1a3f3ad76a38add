"""Per-document token counts for flat, unindexed token files.

Each file contains only little-endian token ids, with a separator id after each document. Files are split
into blocks that are scanned independently, so many tasks can read one large file in parallel. A block
gives the offsets of every document that ends in it, except for the start of the first. That start comes
from a prefix scan over one row per block: the running maximum of each block's last separator position.
"""

from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rootline.llm.scratch import stored
from rootline.plans import settings

BLOCK_TOKENS = 1 << 22

_FRAGMENTS_SCHEMA = "path STRING, block BIGINT, start BIGINT, end BIGINT, is_closed BOOLEAN, block_reach BIGINT"


def list_token_files(
    spark: SparkSession, directory: str, pattern: str = "*.bin"
) -> DataFrame:
    """Recursively list ``(path, length)`` for the matching files in a directory, without opening them."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return reader.load(directory).select("path", "length")


def count_document_tokens(
    files: DataFrame,
    separator: int,
    id_bytes: int = 2,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return ``path``, ``start``, ``n_tokens`` and ``is_closed`` for each document in the ``(path, length)`` files.

    ``start`` is the token offset within the file. ``n_tokens`` excludes the separator, so two consecutive
    separators delimit an empty document. Ids after a file's last separator form an unclosed document.
    Trailing bytes that do not form a full id are ignored, as are empty files and rows with a null.
    Duplicate file entries are read once. Paths must be URIs on a file system that Arrow supports.
    A document may span any number of blocks. Other columns are ignored, and empty input gives an empty result.
    """
    sizes = (
        files.select("path", F.expr(f"length DIV {id_bytes}").alias("n_ids"))
        .dropna()
        .where("n_ids > 0")
        .distinct()
    )
    block_starts = F.sequence(F.lit(0), F.col("n_ids") - 1, F.lit(block_tokens))
    blocks = sizes.withColumn("block", F.explode(block_starts))
    partitioned = blocks.repartition(
        settings.shuffle_partitions(files.sparkSession), "path", "block"
    )
    scan = partial(
        _scan_blocks, separator=separator, id_bytes=id_bytes, block_tokens=block_tokens
    )
    fragments = stored(partitioned.mapInArrow(scan, _FRAGMENTS_SCHEMA), "document-ends")

    preceding_blocks = (
        Window.partitionBy("path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    filled_start = F.coalesce(F.max("block_reach").over(preceding_blocks), F.lit(0))
    first_documents = fragments.where("start IS NULL").withColumn("start", filled_start)
    documents = fragments.where("start IS NOT NULL").unionByName(first_documents)
    return documents.select(
        "path", "start", (F.col("end") - F.col("start")).alias("n_tokens"), "is_closed"
    )


def summarize_token_counts(documents: DataFrame, *keys: str) -> DataFrame:
    """Aggregate document, token and unclosed counts and the maximum length, by key (e.g. ``path``) or overall."""
    return documents.groupBy(*keys).agg(
        F.count("*").alias("n_documents"),
        F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("n_tokens"),
        F.max("n_tokens").alias("longest"),
        F.count_if(~F.col("is_closed")).alias("n_unclosed"),
    )


def _scan_blocks(
    batches: Iterator[pa.RecordBatch], separator: int, id_bytes: int, block_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Yield the documents that end in each block.

    The first has a null ``start``. ``block_reach`` is the start offset of the document following the last.
    """
    for row in (row for batch in batches for row in batch.to_pylist()):
        block_start = row["block"]
        n_ids = min(block_tokens, row["n_ids"] - row["block"])
        file_system, path = FileSystem.from_uri(quote(row["path"], safe="/:@"))
        with file_system.open_input_file(path) as file:
            ids = np.frombuffer(
                file.read_at(n_ids * id_bytes, block_start * id_bytes),
                f"<u{id_bytes}",
                n_ids,
            )
        ends = block_start + np.flatnonzero(ids == separator)
        if block_start + n_ids == row["n_ids"] and ids[-1] != separator:
            ends = np.append(ends, row["n_ids"])
        if len(ends):
            yield pa.record_batch(
                {
                    "path": pa.repeat(row["path"], len(ends)),
                    "block": np.full(len(ends), block_start),
                    "start": pa.array(
                        np.roll(ends, 1) + 1, mask=np.arange(len(ends)) == 0
                    ),
                    "end": ends,
                    "is_closed": ends < row["n_ids"],
                    "block_reach": np.full(len(ends), ends[-1] + 1),
                }
            )
