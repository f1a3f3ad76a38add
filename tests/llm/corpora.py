"""Small test corpora. All texts, addresses and numbers are synthetic."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es ing tion ly".split(),
    "fr": "é è le ou ai eau on ment que oi eux elle ç ier".split(),
    "ru": "ра то ст но ен ов ни ко ли по ть ж".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "words",
    "start",
    "size",
    "hash",
    "spans",
    "copies",
    "kept",
    "offset",
    "fingerprint",
    "id",
)


def generate_text(rng, n_words, lang="en"):
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).rstrip()


def benchmark_items():
    rng = Random(1)
    items = [(n, generate_text(rng, 30)) for n in range(8, 12)]
    return [
        *items,
        items[0],
        (2, items[1][1]),
        (3, "Zebra, QUAGGA!"),
        (4, None),
        (5, "?!"),
        (None, "okapi"),
    ]


def edge_case_rows():
    """Return ``(doc_id, text, lang, source)`` rows with nulls, duplicates, reused IDs, unusual characters and long texts."""
    rng, items = Random(2), dict(benchmark_items())
    langs = [rng.choice(list(SYLLABLES)) for _ in range(90)]
    texts = [generate_text(rng, rng.randint(25, 160), lang) for lang in langs]
    long_text = generate_text(rng, 30_000)
    passage = generate_text(rng, 60)
    texts += [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "Two WORDS",
        "1234 ... 56",
        "É é K k İ ΑΣ. \x00 \x1f \x85 \xa0 😀",
    ]
    texts += [
        long_text,
        long_text + " more",
        texts[0],
        texts[0].upper(),
        "ab" * 400,
        "spam " * 90,
        "same line\n \n \n" * 30,
    ]
    texts += [
        f"{generate_text(rng, n)} {passage} {generate_text(rng, 9)}" for n in range(12)
    ]
    texts += [
        f"{texts[1]} {items[8].upper()}",
        f"{items[9]} {items[10][:150]}",
        f"{generate_text(rng, 900)} {items[11]}",
    ]
    texts += [
        "zebra quagga",
        "A zebra; quagga. zebra-quagga okapi",
        "a <|endoftext|> b<|endoftext|>\n\n  it's  　 x ",
    ]
    texts += [
        "😀é a.b@example.com_c@example.org, x@y 10.0.0.1.2.3.4.5 1.2.3.256 000255.1.1.0000000000000000000001",
        "4111 1111 1111 1111, 4111-1111-1111-1112; +1 (555) 010-9999. +12 34 +4111111111111111 +378282246310005",
    ]
    langs += [rng.choice(["en", None]) for _ in texts[len(langs) :]]
    sources = [rng.choice(["big", "big", "big", "Zed", "éa", None]) for _ in texts]
    rows = [
        (3 * n - 9, *row)
        for n, row in enumerate(zip(texts, langs, sources, strict=True))
    ]
    rows += [
        rows[5],
        rows[5],
        rows[-1],
        rows[-8],
        (rows[6][0], generate_text(rng, 70), "en", "tiny"),
    ]
    rows += [
        (None, generate_text(rng, 50), "en", "big"),
        (None, texts[7], None, None),
        (2**62, "", "en", "void"),
    ]
    rng.shuffle(rows)
    return rows


def documents_table(rows):
    """Build a documents table with extra columns whose names conflict. Rows may omit language and source."""
    rows = [(*row, "en", "web")[:4] if len(row) == 2 else row for row in rows]
    types = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    columns = {
        name: pa.array([row[i] for row in rows], types[name])
        for i, name in enumerate(types)
    }
    columns["n_chars"] = pa.array(
        [row[1] and len(row[1]) or 0 for row in rows], pa.int64()
    )
    return pa.table(
        columns
        | {
            name: pa.array([name] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
        }
    )


def documents(spark, rows):
    return spark.createDataFrame(documents_table(rows))


def write_corpus(data_dir, rows, items):
    """Write the documents and benchmark tables to ``data_dir``, splitting the documents across several files."""
    (data_dir / "documents.parquet").mkdir()
    for part in range(3):
        pq.write_table(
            documents_table(rows[part::3]),
            data_dir / "documents.parquet" / f"{part}.parquet",
        )
    columns = {
        "item_id": [item[0] for item in items],
        "text": [item[1] for item in items],
    }
    schema = pa.schema({"item_id": pa.int64(), "text": pa.string()})
    pq.write_table(pa.table(columns, schema), data_dir / "benchmark.parquet")
    return str(data_dir)


def read_rows(data_dir):
    table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text", "lang", "source"]
    )
    return [tuple(row.values()) for row in table.to_pylist()]
