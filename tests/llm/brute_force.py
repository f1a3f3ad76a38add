"""Brute-force reference implementations of the corpus queries over ``(doc_id, text, ...)`` rows."""

import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from math import exp, log2, log10
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from rootline.llm.tokenizing import default_tokenizer_file

ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def is_held_out(doc_id, n_folds):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % n_folds == 2


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return sum(terms) % 10 == 0


SEED_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def validated_spans(rows):
    for doc_id, text, *_ in rows:
        spans_by_kind = {
            kind: [
                match.span()
                for match in re.finditer(pattern, text or "")
                if is_valid(match.group())
            ]
            for kind, (pattern, is_valid) in SEED_PATTERNS.items()
        }
        serialized = ",".join(
            f"{kind}:{start}:{end}"
            for kind, spans in spans_by_kind.items()
            for start, end in spans
        )
        yield doc_id, *map(len, spans_by_kind.values()), sha256(
            serialized.encode()
        ).hexdigest()


def token_ids(texts, tokenizer_file=None):
    tokenizer = Tokenizer.from_file(tokenizer_file or default_tokenizer_file())
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def token_digests(rows):
    rows, start = (
        sorted(
            rows,
            key=lambda row: (row[0] is not None, row[0] or 0, (row[1] or "").encode()),
        ),
        0,
    )
    for row, ids in zip(rows, token_ids(row[1] for row in rows), strict=True):
        yield row[0], start, len(ids) + 1, zlib.crc32(
            np.array([*ids, 0], "<u4").tobytes()
        )
        start += len(ids) + 1


def ppm_bits(training_texts, text, order):
    """Compute the code length of ``text`` in bits, byte by byte, using PPM method C with exclusions."""
    context_counts = defaultdict(Counter)
    for training_text in training_texts:
        for pos, byte in enumerate(training_text):
            for depth in range(min(order, pos) + 1):
                context_counts[training_text[pos - depth : pos]][byte] += 1
    bits = 0.0
    for pos, byte in enumerate(text):
        excluded = set()
        for depth in range(min(order, pos), -1, -1):
            if counts := context_counts.get(text[pos - depth : pos]):
                total = sum(
                    n for symbol, n in counts.items() if symbol not in excluded
                ) + len(counts)
                bits -= log2((counts[byte] or len(counts)) / total)
                if byte in counts:
                    break
                excluded |= set(counts)
        else:
            bits += log2(256 - len(excluded))
    return bits


def context_mixing_bits(logits, model, adaptation, text):
    """Compute the context-mixing code length bit by bit. ``logits`` maps each observed context to its 64 bytes."""
    weights = model.weights.astype(float)
    gains = model.gains.astype(float)
    bits = 0.0
    nibbles = (bytes(6) + b"\x01" + text).hex()
    step = 2 * adaptation.step_bytes
    for start in range(14, len(nibbles), step):
        weight_grad = np.zeros_like(weights)
        gain_grad = np.zeros_like(gains)
        for i in range(start, min(start + step, len(nibbles))):
            rows = [
                logits.get(int("1" + nibbles[i - 2 * order - i % 2 : i], 16), bytes(64))
                for order in model.orders
            ]
            gate = 2 * sum(map(any, rows)) + i % 2
            for inputs in (
                np.frombuffer(b"".join(rows), np.int8)
                .reshape(-1, 16, 4)[:, int(nibbles[i], 16)]
                .T
                / 12
            ):
                mixed_logit = min(max(weights[:, gate] @ inputs, -10.9), 10.9)
                bucket = int(abs(mixed_logit))
                probability = 1 / (1 + exp(-gains[bucket] * mixed_logit))
                bits -= log2(probability)
                weight_grad[:, gate] += (1 - probability) * gains[bucket] * inputs
                gain_grad[bucket] += (1 - probability) * mixed_logit
        weights += adaptation.mixer_rate * weight_grad
        gains = np.clip(gains + adaptation.refiner_rate * gain_grad, 0.25, 2)
    return bits


def repeat_digests(rows, length=200):
    texts = [(row[1] or "").encode() for row in rows]
    substring_counts = Counter(
        text[pos : pos + length]
        for text in texts
        for pos in range(len(text) - length + 1)
    )
    for row, text in zip(rows, texts, strict=True):
        mask = bytearray(len(text))
        for pos in range(len(text) - length + 1):
            if substring_counts[text[pos : pos + length]] > 1:
                mask[pos : pos + length] = b"x" * length
        deduped = bytes(
            byte
            for byte, is_repeated in zip(text, mask, strict=True)
            if not is_repeated
        )
        yield row[0], len(text), len(text) - len(deduped), len(
            re.findall(b"x+", mask)
        ), sha256(deduped).hexdigest()


def unigram_scores(rows):
    doc_tokens = [
        [*split_words((row[1] or "").translate(ASCII_LOWERCASE_TABLE)), None]
        for row in rows
    ]
    training_docs = (
        tokens
        for row, tokens in zip(rows, doc_tokens, strict=True)
        if not is_held_out(row[0], 7)
    )
    counts = Counter(token for tokens in training_docs for token in tokens)
    total = counts.total()
    for row, tokens in zip(rows, doc_tokens, strict=True):
        score = sum(
            log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens
        )
        yield row[0], is_held_out(row[0], 7), len(tokens), sum(
            token in counts for token in tokens
        ), total, score


def simhash(text):
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def components(fingerprints, max_distance=3):
    """Map each fingerprint to its connected component using all-pairs Hamming distance."""
    groups = []
    for fp in set(fingerprints):
        matches = [
            group
            for group in groups
            if any((fp ^ member).bit_count() <= max_distance for member in group)
        ]
        groups = [group for group in groups if group not in matches] + [
            frozenset({fp}).union(*matches)
        ]
    return {member: group for group in groups for member in group}


def near_duplicates(rows):
    fingerprints = [simhash(row[1]) for row in rows]
    groups = components(fingerprints)
    for row, fp in zip(rows, fingerprints, strict=True):
        ids = (
            other_row[0]
            for other_row, other_fp in zip(rows, fingerprints, strict=True)
            if other_fp in groups[fp]
        )
        yield row[0], f"{fp:016x}", min(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )


def quality_signals(rows):
    for doc_id, text, *_ in rows:
        words, lines = split_words(text), [
            line for line in (text or "").split("\n") if split_words(line)
        ]
        ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        ngram_counts = Counter(ngrams)
        n_repeated = len(
            {
                i + n
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for n in range(8)
            }
        )
        counts = (
            sum(map(len, words)),
            len(re.findall("[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)),
        )
        yield doc_id, len(words), *counts, n_repeated, len(
            words
        ) < 20 or 100 * n_repeated > 30 * len(words)


def compute_mix_targets(rows):
    """Return each source's size and target, iteratively redistributing the excess from capped sources."""
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}, {}
    while weights:
        words_per_weight = (1.5 * sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            name: 2.0 * sizes[name]
            for name in weights
            if weights[name] * words_per_weight > 2 * sizes[name]
        }
        targets |= capped or {
            name: weight * words_per_weight for name, weight in weights.items()
        }
        weights = {
            name: weight for name, weight in weights.items() if name not in targets
        }
    return {name: (sizes[name], targets[name]) for name in names}
