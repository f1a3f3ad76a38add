"""Tokenization of full texts using a tokenizer file from the ``tokenizers`` library."""

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rootline.llm.batches import lengths_to_offsets, get_text_buffers

MAX_BATCH_BYTES = 1 << 22

_MOST_REMEMBERED_PIECES = 1_000_000
_PIECES_PER_STRING = 64
_STRINGS_PER_CALL = 256


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE vocabulary in the ``$TOKENIZER_DIR`` directory."""
    return str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


class Encoder:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, followed by ``end_id``.

    Byte-level BPE never merges a word with the whitespace after it. For such tokenizers, ``token_bytes``
    gives each token's length in bytes, texts are split at those boundaries, and each distinct piece is
    encoded once and cached. This is several times faster than encoding full texts.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        token_bytes: np.ndarray | None,
        end_id: int,
        specials_as_text: bool,
    ):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        self._end_id = end_id
        self._token_bytes = token_bytes
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text's ids."""
        ids, offsets = (
            self._encode_whole(texts)
            if self._token_bytes is None
            else self._encode_by_pieces(texts)
        )
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        chunks = [pa.array([], pa.list_(pa.int32()))]
        for start in range(0, len(texts), _STRINGS_PER_CALL):
            strings = texts.slice(start, _STRINGS_PER_CALL).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], chunks[0].type)
            )
        ids = pa.concat_arrays(chunks)
        return ids.values.to_numpy(), lengths_to_offsets(ids.value_lengths().to_numpy())

    def _encode_by_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = get_text_buffers(texts)
        is_split = _safe_split_mask(data)
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        pieces = _to_string_array(data, splits).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        return (
            ids.values.to_numpy(),
            lengths_to_offsets(ids.value_lengths().to_numpy())[
                np.searchsorted(splits, offsets)
            ],
        )

    def _ids_of(self, pieces: pa.Array) -> pa.ListArray:
        if len(self._pieces) > _MOST_REMEMBERED_PIECES:
            self._forget()
        piece_indices = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices[piece_indices >= 0]] = np.flatnonzero(
            piece_indices >= 0
        )
        is_cache_miss = cache_indices < 0
        cache_indices[is_cache_miss] = len(self._pieces) + np.arange(
            is_cache_miss.sum()
        )
        self._remember(pieces.filter(is_cache_miss))
        return self._ids.take(cache_indices)

    def _remember(self, pieces: pa.Array) -> None:
        """Encode and cache new pieces, concatenating those BPE cannot merge and splitting the ids by byte offset."""
        data, offsets = get_text_buffers(pieces)
        is_boundary = ~_safe_split_mask(data)[offsets] | (
            np.arange(len(offsets)) % _PIECES_PER_STRING == 0
        )
        ids, _ = self._encode_whole(_to_string_array(data, offsets[is_boundary]))
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        ).astype(np.int32)
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._ids = pa.concat_arrays(
            [self._ids, pa.ListArray.from_arrays(id_offsets, ids)]
        )

    def _forget(self) -> None:
        self._pieces, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.int32())
        )


def broadcast_encoder(
    spark: SparkSession,
    tokenizer_file: str,
    end_id: int,
    specials_as_text: bool = False,
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer so executors do not need the file, and return an ``Encoder`` factory for tasks to call.

    With ``specials_as_text``, special tokens that appear in a text are encoded as ordinary text.
    """
    config_json = Path(tokenizer_file).read_text(encoding="utf-8")
    # Each worker deserializes a broadcast only once, which matters because every tokenizer instance leaks some memory.
    broadcast = spark.sparkContext.broadcast(
        (Tokenizer.from_str(config_json), _bytes_per_token(json.loads(config_json)))
    )
    return lambda: Encoder(*broadcast.value, end_id, specials_as_text)


def _bytes_per_token(config: dict) -> np.ndarray | None:
    """Return the byte length of each token by id, or None if the tokenizer is not plain byte-level BPE."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    is_plain_bpe = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and model.get("type") == "BPE"
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or {" ", "\n"} & set(token["content"])
            for token in added_tokens
        )
    )
    if not is_plain_bpe:
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int64)


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets where a space or line feed follows a known non-whitespace character."""
    ends_non_whitespace = (data > 0x20) & (data < 0x7F)
    # No two-byte UTF-8 character at or above U+00C0 is whitespace.
    ends_non_whitespace[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = ends_non_whitespace[:-1] & (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    )
    return is_split


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
