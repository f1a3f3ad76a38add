"""Small synthetic test tables with far more data quality problems than real data.

A third of each log belongs to one hot key, one record is redelivered many times, cycles form and break
constantly, and the ids and bytes deliberately include edge cases and corruption.
"""

import json
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from rootline import ROOT, UNDEFINED
from rootline.queries.dataset import TABLE_SCHEMAS

EDGE_CASE_IDS = [
    "",
    " ",
    "a/b",
    "a, b",
    'q"\\',
    "É",
    "E\u0301",
    "ｚ",
    "🧰",
    "__ROOT__",
    "n1 ",
    "N1",
    "\ufeffx",
    "x" * 1500,
]
IDS = [*EDGE_CASE_IDS, "shared:backlog", *(f"n{number}" for number in range(45))]
EPOCH = datetime(2024, 1, 1, tzinfo=UTC)
ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "BOOLEAN": pa.bool_(),
    "DOUBLE": pa.float64(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<STRING>": pa.list_(pa.string()),
}


def generate_edge_rows(rng: Random, n_rows: int = 400) -> list[tuple]:
    """Generate half a year of ``(seq, child_id, parent_id, sent_at)`` rows in log order, with gaps and late data."""
    rows, seq, parents = [], -50, {}
    for i in range(n_rows):
        seq += rng.choice([1, 1, 7, 10**9])
        known_ids = IDS[: 12 + i * (len(IDS) - 12) // n_rows]
        child = rng.choices(
            ["n0", rng.choice(known_ids), None, ROOT, UNDEFINED], [33, 64, 1, 1, 1]
        )[0]
        random_parent = rng.choice(IDS[: len(known_ids) + 8])
        candidate_parents = [
            random_parent,
            "shared:backlog",
            parents.get(child),
            ROOT,
            None,
            UNDEFINED,
            child,
        ]
        parents[child] = rng.choices(candidate_parents, [52, 25, 12, 3, 2, 3, 3])[0]
        days = 195 * i / n_rows - rng.choices([0, 40], [95, 5])[0]
        rows.append((seq, child, parents[child], EPOCH + timedelta(days=days)))
    return rows


def make_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)

    def random_ids(max_count: int) -> list[str]:
        return rng.choices([*IDS[:25], ROOT, UNDEFINED], k=rng.randint(0, max_count))

    def skewed_id() -> str:
        return rng.choice(["n0", rng.choice(IDS), rng.choice([*IDS, ROOT, UNDEFINED])])

    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    def encode_with_noise(text: str | None) -> bytes | None:
        corrupt_suffix = rng.choices(
            [b"", b"\xff", b"\xe9x", b"\xf0\x9f", b"\xed\xa0\x80"], [96, 1, 1, 1, 1]
        )[0]
        return None if text is None else text.encode() + corrupt_suffix

    def simulate_redelivery(rows: list[tuple]) -> list[tuple]:
        rows = [*rows, *rng.sample(rows, 20), *[rows[len(rows) // 2]] * 60]
        return rng.sample(rows, len(rows))

    def assign_partitions(edges: list[tuple]) -> list[tuple]:
        """Partition edges by child, occasionally misrouting one. Truncate timestamps to the month so moves tie."""
        offsets, rows = Counter(), []
        for _, child, parent, sent_at in edges:
            partition = (len(child or "") + (rng.random() < 0.1)) % 4
            offsets[partition] += 1
            rows.append(
                (
                    offsets[partition],
                    encode_with_noise(child),
                    encode_with_noise(parent),
                    EPOCH.replace(month=sent_at.month),
                    partition,
                )
            )
        return rows

    def make_edge_line() -> str:
        tokens = [skewed_id() for _ in range(rng.choice([0, 1, 2, 2, 2, 2, 3, 4, 12]))]
        separator = rng.choice([" ", " ", " ", "\t", "\x0b", "\r", "   ", "\u00a0"])
        return (
            rng.choice(["", "", "\x01 "])
            + separator.join(tokens)
            + rng.choice(["", "", "\n", " \u2028"])
        )

    def make_topic_record(offset: int) -> tuple:
        topic, payload = rng.choice(
            [
                (
                    "child-parent-transition",
                    {"old_parent_id": skewed_id(), "new_parent_id": skewed_id()},
                ),
                (
                    "parent-child-transition",
                    {"child_id": skewed_id(), "is_add": rng.random() < 0.5},
                ),
                ("children", {"children": random_ids(4)}),
                *[("destination", {"version": 2, "parents": random_ids(4)})] * 3,
                ("elsewhere", {"parents": []}),
            ]
        )
        if rng.random() < 0.15:
            payload[list(payload)[-1]] = rng.choice(
                [None, 7, "true", ["a", None], ["a", 1], [["a"]], {"v": 1}]
            )
        value = json.dumps(payload, ensure_ascii=rng.random() < 0.5).encode()
        value = rng.choices(
            [value, None, b"", value[:-1], value + b"x", b"[%s]" % value],
            [80, 8, 3, 3, 3, 3],
        )[0]
        return offset, topic, encode_with_noise(maybe_null(skewed_id())), value

    parent_ids = [*IDS[:6], ROOT, UNDEFINED]
    logs = {
        "edge_log": generate_edge_rows(rng),
        "source_records": [
            (seq, encode_with_noise(child), encode_with_noise(parent), sent_at)
            for seq, child, parent, sent_at in generate_edge_rows(rng)
        ],
        "parent_transitions": [
            (
                seq,
                skewed_id(),
                maybe_null(rng.choice(parent_ids)),
                maybe_null(rng.choice(parent_ids)),
            )
            for seq in range(300)
        ],
        "child_transitions": [
            (3 * seq, skewed_id(), skewed_id(), rng.random() < 0.6)
            for seq in range(400)
        ],
        "child_set_log": [(seq, skewed_id(), random_ids(6)) for seq in range(150)],
        "lineage_log": [(5 * seq, skewed_id(), random_ids(3)) for seq in range(150)],
        "topic_records": [make_topic_record(offset) for offset in range(400)],
    }
    return {
        **{name: simulate_redelivery(rows) for name, rows in logs.items()},
        "edge_lines": [
            (number * 10**16, make_edge_line())
            for number in rng.sample(range(-100, 100), 200)
        ],
        "region": [(0,), (1,)],
        "nation": [(0, 0), (1, 0), (2, 1), (3, None), (4, 9)],
        "customer": [(key, maybe_null(rng.randrange(7))) for key in range(30)],
        "supplier": [(key, maybe_null(rng.randrange(8))) for key in range(10)],
        "orders": [
            (
                key,
                maybe_null(rng.choice([0, *rng.sample(range(35), 2)])),
                maybe_null(key * 1.25),
            )
            for key in range(200)
        ],
        "partitioned_records": simulate_redelivery(
            assign_partitions(generate_edge_rows(rng))
        ),
        "stock_updates": simulate_redelivery(
            [
                (
                    7 * n,
                    maybe_null(skewed_id()),
                    maybe_null(rng.choice([-3, -1, 0, 2, 2**40])),
                    EPOCH,
                )
                for n in range(300)
            ]
            + [(-1, "never placed", 5, EPOCH)]
        ),
    }


def write_rows(path: Path, rows: list[tuple], schema: str) -> str:
    fields = [field.split() for field in schema.split(", ")]
    columns = {
        name: pa.array([row[i] for row in rows], ARROW_TYPES[dtype])
        for i, (name, dtype) in enumerate(fields)
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)
    return str(path)


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)
