"""Token ids as a Parquet table with one array per document, laid out for selective reads.

``<path>/documents`` has one file per shard. Read in file name order, the documents are sorted by
ascending ``doc_id``. Row groups and pages are kept small, and the page index has min/max statistics for
every page. A filter on ``doc_id`` therefore reads only a few pages, and metadata queries read no token ids.
``<path>/shards`` stores the global token offset at which each shard starts.
"""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rootline.llm.batches import lengths_to_offsets, split_batches
from rootline.llm.documents import doc_id, text_or_empty
from rootline.llm.scratch import frugally, stored
from rootline.llm.tokenizing import (
    MAX_BATCH_BYTES,
    default_tokenizer_file,
    broadcast_encoder,
)
from rootline.plans import settings
from rootline.plans.checkpoints import checkpoint
from rootline.plans.joins import lookup_join

# Shards are range-partitioned by id and a text prefix of this length, so a hot or null id can span several shards.
_SPLIT_KEY_CHARS = 64
_ENCODED_SCHEMA = (
    "offset BIGINT, n_tokens BIGINT, ids_crc32 BIGINT, token_ids ARRAY<INT>"
)
_RESERVED_COLUMNS = {
    "doc_id",
    "text",
    "shard",
    "shard_start",
    "offset",
    "start",
    "n_tokens",
    "ids_crc32",
    "token_ids",
}


@dataclass(frozen=True)
class Layout:
    """Parquet encoding, row group and page settings. Delta encoding suits vocabularies too large for a dictionary."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 512 << 10
    page_rows: int = 512

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return the options for Spark's Parquet writer."""
        return {
            "compression": "zstd",
            "parquet.enable.dictionary": self.encoding == "dictionary",
            "parquet.writer.version": {"dictionary": "v1", "delta": "v2"}[
                self.encoding
            ],
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Rows are large and vary in size, so check sizes far more often than the default.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


def write_token_table(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    metadata: Sequence[str] = (),
    layout: Layout = Layout(),
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids and ``metadata`` columns to a new path.

    A null or empty text yields only ``end_id``. Every row is written, including duplicates. Null ids sort
    first, and ties on the id are ordered by text. There is one shard per shuffle partition.
    Long texts are never truncated, other columns are ignored, and empty input gives an empty table.
    """
    if conflicts := _RESERVED_COLUMNS.intersection(metadata):
        raise ValueError(
            f"A token table has columns of its own named {sorted(conflicts)}"
        )
    spark = docs.sparkSession
    create_encoder = broadcast_encoder(
        spark, tokenizer_file or default_tokenizer_file(), end_id
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, batch_start = create_encoder(), 0
        for batch in split_batches(batches, MAX_BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            output = batch.drop_columns("text").append_column(
                "offset", pa.array(batch_start + offsets[:-1])
            )
            output = output.append_column("n_tokens", pa.array(np.diff(offsets)))
            output = output.append_column("ids_crc32", _checksums(ids, offsets))
            yield output.append_column(
                "token_ids", pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
            )
            batch_start += len(ids)

    texts = docs.select(doc_id(), *metadata, text_or_empty().alias("text"))
    text_prefix = F.left("text", F.lit(_SPLIT_KEY_CHARS))
    shards = texts.repartitionByRange(
        settings.shuffle_partitions(spark), "doc_id", text_prefix
    )
    ordered = shards.sortWithinPartitions("doc_id", "text")
    schema = f"{texts.drop('text').schema.toDDL()}, {_ENCODED_SCHEMA}"
    encoded = ordered.mapInArrow(encode, schema).withColumn(
        "shard", F.spark_partition_id()
    )
    with frugally(spark):
        encoded.write.options(**layout.writer_options()).parquet(f"{path}/documents")

    # The unpartitioned window processes only one row per file.
    shard_sizes = (
        spark.read.parquet(f"{path}/documents")
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shard_sizes.withColumn("shard_start", shard_start).write.parquet(f"{path}/shards")


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, metadata, ``n_tokens``, ``ids_crc32``, ``token_ids`` and ``start``.

    ``start`` is the total token count of all preceding documents. ``ids_crc32`` is the CRC-32 of the document's
    token ids as little-endian 32-bit integers. Predicate pushdown and column pruning are supported.
    """
    shards = checkpoint(
        spark.read.parquet(f"{path}/shards").select("shard", "shard_start")
    )
    joined = lookup_join(spark.read.parquet(f"{path}/documents"), shards, ["shard"])
    return joined.withColumn("start", F.col("shard_start") + F.col("offset")).drop(
        "shard", "shard_start", "offset"
    )


def checksum_token_table(spark: SparkSession, path: str) -> DataFrame:
    """Verify every document's checksum and return the table without ``token_ids``. Fails on any mismatch."""
    table = read_token_table(spark, path)
    return stored(
        table.mapInArrow(_verify_checksums, table.drop("token_ids").schema),
        "token-checksums",
    )


def _checksums(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    ids = ids.astype("<i4", copy=False)
    return pa.array(
        [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)], pa.int64()
    )


def _verify_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        token_ids = batch["token_ids"]
        actual = _checksums(
            token_ids.flatten().to_numpy(),
            lengths_to_offsets(token_ids.value_lengths().to_numpy()),
        )
        if not actual.equals(batch["ids_crc32"]):
            raise ValueError(
                f"The ids of a document from {batch['doc_id'][0]} on are not those that were written"
            )
        yield batch.drop_columns("token_ids")
