"""Tests that token ids match the reference tokenizer, round-trip through files, and are counted exactly."""

import json
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rootline.llm import tokenizing
from rootline.llm.token_counts import (
    count_document_tokens,
    list_token_files,
    summarize_token_counts,
)
from rootline.llm.token_table import (
    Layout,
    checksum_token_table,
    read_token_table,
    write_token_table,
)
from tests.comparison import rows_of
from tests.llm import brute_force
from tests.llm.corpora import documents, generate_text

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　",
    " ",
    " ",
    *"aZ1.'é…語😀\x00",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(spark, monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_MOST_REMEMBERED_PIECES", 3_000)
    random = Random(1)
    file = Path(tokenizing.default_tokenizer_file()).with_name(name)
    encoder = tokenizing.broadcast_encoder(spark, str(file), end_id=7)()
    for n_texts, max_fragments in ((1, 0), (900, 30), (900, 30), (900, 4), (2, 5_000)):
        texts = [
            "".join(
                random.choices(EDGE_CASE_FRAGMENTS, k=random.randint(0, max_fragments))
            )
            for _ in range(n_texts)
        ]
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            [*doc_tokens, 7] for doc_tokens in brute_force.token_ids(texts, str(file))
        ]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
        ] == expected


def test_default_tokenizer_supports_piecewise_encoding():
    definition = json.loads(
        Path(tokenizing.default_tokenizer_file()).read_text(encoding="utf-8")
    )
    assert tokenizing._bytes_per_token(definition) is not None


@pytest.mark.parametrize(
    ("encoding", "named"),
    [("dictionary", "DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_files_are_sorted_and_use_configured_layout(
    spark, tmp_path, encoding, named
):
    random = Random(2)
    texts = [generate_text(random, 150) for _ in range(600)]
    docs = documents(spark, random.sample(list(enumerate(texts)), len(texts)))
    write_token_table(
        docs,
        str(tmp_path),
        metadata=["source"],
        layout=Layout(encoding, row_group_bytes=60_000),
    )

    files = sorted((tmp_path / "documents").glob("part-*"))
    assert [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ] == list(range(600))
    footer = pq.read_metadata(files[0])
    columns = map(footer.row_group(0).column, range(footer.num_columns))
    token_column = next(
        column for column in columns if column.path_in_schema.startswith("token_ids")
    )
    assert footer.num_row_groups > 1
    assert (
        named in str(token_column.encodings)
        and token_column.has_column_index
        and token_column.has_offset_index
    )

    table = read_token_table(spark, str(tmp_path))
    expected = brute_force.token_ids(texts)
    filtered_df = table.where("doc_id = 500").select("start", "source", "token_ids")
    assert rows_of(filtered_df) == [
        (sum(map(len, expected[:500])) + 500, "web", [*expected[500], 0])
    ]
    plan = filtered_df.drop("token_ids")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,500)" in plan and "token_ids" not in plan


def test_null_id_rows_are_spread_across_shards_and_sorted_by_text(spark, tmp_path):
    texts = [generate_text(Random(n), 30) for n in range(400)]
    write_token_table(documents(spark, [(None, text) for text in texts]), str(tmp_path))
    shards = [
        pq.read_table(file)["token_ids"].to_pylist()
        for file in sorted((tmp_path / "documents").glob("part-*"))
    ]
    assert max(map(len, shards)) < 0.6 * len(texts)
    assert [ids[:-1] for shard in shards for ids in shard] == list(
        brute_force.token_ids(sorted(texts))
    )


def test_checksum_detects_corrupted_token_ids(spark, tmp_path):
    write_token_table(documents(spark, [(1, "some words")]), f"{tmp_path}/sound")
    # This copy is corrupted on purpose.
    for name, overrides in (
        ("shards", {}),
        ("documents", {"token_ids": F.reverse("token_ids")}),
    ):
        spark.read.parquet(f"{tmp_path}/sound/{name}").withColumns(
            overrides
        ).write.parquet(f"{tmp_path}/altered/{name}")
    with pytest.raises(Exception, match="not those that were written"):
        checksum_token_table(spark, f"{tmp_path}/altered")


def test_rejects_reserved_metadata_column_names(spark, tmp_path):
    with pytest.raises(ValueError, match="offset"):
        write_token_table(documents(spark, []), str(tmp_path), metadata=["offset"])


@pytest.mark.parametrize(("id_bytes", "block_tokens"), [(2, 1), (2, 7), (4, 1_000)])
def test_counts_document_tokens_across_block_boundaries(
    spark, tmp_path, id_bytes, block_tokens
):
    # Adjacent tokens 256 and 1 contain the separator's byte pattern at an unaligned offset.
    random = Random(3)
    separator = 257
    folder = tmp_path / "flat 100%"
    contents = {
        "empty": [],
        "ends": [separator] * 3,
        "open": [5] * 40,
        "long": [256, 1] * 50 + [separator],
    }
    contents["mixed"] = random.choices([separator, 0, 1, 256, 65_535], k=400)
    folder.mkdir()
    expected = []
    for name, ids in contents.items():
        (folder / f"{name}.bin").write_bytes(
            np.array(ids, f"<u{id_bytes}").tobytes() + b"\x01"
        )
        start = 0
        for position, token in enumerate(ids):
            if token == separator or position == len(ids) - 1:
                expected.append(
                    (
                        name,
                        start,
                        position - start + (token != separator),
                        token == separator,
                    )
                )
                start = position + 1

    files = list_token_files(spark, str(folder))
    files = (
        files.union(files)
        .union(spark.sql("SELECT NULL, 8"))
        .selectExpr("*", "1 AS block", "2 AS start")
    )
    counts_df = count_document_tokens(files, separator, id_bytes, block_tokens)
    assert [(Path(path).stem, *rest) for path, *rest in rows_of(counts_df)] == sorted(
        expected
    )
    assert summarize_token_counts(counts_df).first()[:3] == (
        len(expected),
        sum(row[2] for row in expected),
        100,
    )


def test_empty_directory_has_zero_tokens(spark, tmp_path):
    counts_df = count_document_tokens(
        list_token_files(spark, str(tmp_path)), separator=0
    )
    assert rows_of(summarize_token_counts(counts_df)) == [(0, 0, None, 0)]
