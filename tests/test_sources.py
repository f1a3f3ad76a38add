"""Tests that text lines, bytes and JSON are parsed as documented. The malformed inputs are synthetic."""

from datetime import UTC, datetime
from random import Random

from pyspark.sql import functions as F

from rootline import schemas
from rootline.functions.decoding import is_malformed_utf8, decode_utf8
from rootline.sources import records
from rootline.sources.lines import lines_to_edge_log, read_text_lines, refused_lines
from tests.comparison import rows_of
from tests.conftest import session_settings

VALID_VALUES = {
    b'{"parents":[]}': [],
    b'{"parents":[ "1" ,\n"],[" ]}': ["1", "],["],
    b' {\n"v": {"a": 1, "a": 2}, "parents" : ["a", ""]}\r\n': ["a", ""],
    rb'{"parents":["\u00e9\ud83e\uddf0\"\\"],"_seal":"x","children":7}': ['é🧰"\\'],
}
MALFORMED_VALUES = [
    b"",
    b"null",
    b"{}",
    b'{"parents":null}',
    b'{"parents":"a"}',
    rb'{"parents":"[\"a\"]"}',
    b'{"parents":""}',
    b'{"parents":["a",true]}',
    b'{"parents":["a",{"b":"c"}]}',
    b'{"parents":[null]}',
    b'{"parents":["a",null]}',
    b'{"parents":["a",1]}',
    b'{"parents":[["a"]]}',
    b'{"Parents":["a"]}',
    b'[{"parents":["a"]}]',
    b'{"parents":["a"]',
    b'{"parents":["a"],}',
    b'{"parents":["a"]} x',
    b'{"parents":["a"]}]',
    b'{"parents":["a"]},{"_seal":1}]',
    b'{"parents":["a"]}{"parents":["b"]}',
    b"{'parents':['a']}",
    b'{"parents":["a"],"v":NaN}',
    b'{"parents":["a\tb"]}',
    b'{"parents":["\xff"]}',
    '{"parents":["a"]}'.encode("utf-16"),
]


def test_splits_lines_without_collapsing_separators(spark):
    texts = [
        "a b",
        "\x00 c\td\x0be f\x1f",
        "a b c",
        "",
        "a  b",
        "a   b",
        "a\u00a0b",
        "dump all",
        "x y\u2028",
    ]
    lines = spark.createDataFrame(list(enumerate(texts)), schemas.EDGE_LINES)
    assert rows_of(refused_lines(lines).select("line_no", "n_tokens")) == [
        (2, 3),
        (3, 1),
        (4, 3),
        (6, 1),
    ]
    assert rows_of(lines_to_edge_log(lines, after_seq=10)) == [
        (0, 1, 11, "a", "b"),
        (1, 1, 12, "c", "d"),
        (1, 2, 13, "e", "f"),
        (5, 1, 14, "a", ""),
        (5, 2, 15, "", "b"),
        (7, 1, 16, "dump", "all"),
        (8, 1, 17, "x", "y\u2028"),
    ]


def test_parses_very_long_line(spark):
    line = " ".join(f"c{pair_no} p{pair_no}" for pair_no in range(1, 200_001))
    pairs = lines_to_edge_log(
        spark.createDataFrame([(2**62, line)], schemas.EDGE_LINES)
    )
    assert (
        pairs.where("child_id = 'c' || seq AND parent_id = 'p' || pair_no").count()
        == 200_000
    )


def test_line_numbers_are_consecutive_across_files_and_splits(spark, tmp_path):
    (tmp_path / "a.txt").write_text(
        "".join(f"line {line_no}\n" for line_no in range(1, 101))
    )
    (tmp_path / "b.txt").write_text(
        "".join(f"line {line_no}\r\n" for line_no in range(101, 901))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        assert rows_of(read_text_lines(spark, str(tmp_path))) == [
            (n, f"line {n}") for n in range(1, 901)
        ]


def test_utf8_decoding_matches_python(spark):
    rng = Random(1)
    boundary_bytes = b"A\x80\x90\xa0\xbb\xbf\xc0\xc2\xe0\xed\xef\xf0\xf4\xff"
    samples = [bytes(rng.choices(boundary_bytes, k=4)) for _ in range(2_000)]
    raw_df = spark.createDataFrame([(sample,) for sample in samples], "raw BINARY")
    for sample, text, is_malformed in raw_df.select(
        "raw", decode_utf8("raw"), is_malformed_utf8("raw")
    ).collect():
        assert text == sample.decode(errors="replace")
        assert is_malformed == (text.encode() != sample)


def test_json_values_are_strictly_validated(spark):
    rows = [
        (seq, "destination", b"k", value)
        for seq, value in enumerate([*VALID_VALUES, *MALFORMED_VALUES])
    ]
    decoded = records.decode_records(spark.createDataFrame(rows, schemas.TOPIC_RECORDS))
    actual = {
        bytes(row["record_value"]): (row["status"], row["parents"])
        for row in decoded.collect()
    }
    expected_valid = {value: ("ok", parents) for value, parents in VALID_VALUES.items()}
    assert actual == expected_valid | dict.fromkeys(
        MALFORMED_VALUES, ("malformed", None)
    )


def test_very_large_child_set_round_trips(spark):
    child_sets = spark.range(0, 1, 1, 1).selectExpr(
        "id AS seq",
        "'wide' AS parent_id",
        "array_repeat(repeat('x', 1000), int(id) + 141000) AS children",
    )
    encoded = records.encode_records(child_sets, records.CHILDREN_TOPIC).withColumn(
        "topic", F.lit("children")
    )
    decoded = records.decode_records(encoded, [records.CHILDREN_TOPIC])
    assert rows_of(decoded.selectExpr("status", "size(children)")) == [("ok", 141_000)]


def test_records_round_trip_through_kafka_columns(spark):
    versions = [(1, "", []), (2, "🧰", ["a/b", '"\\', "\n\x00\x7f\u2028"])]
    encoded = records.encode_records(
        spark.createDataFrame(versions, schemas.LINEAGE_LOG), records.LINEAGE_TOPIC
    )
    assert (
        encoded.where("seq = 2").first()[2].decode()
        == '{"parents":["a/b","\\"\\\\","\\n\\u0000\x7f\u2028"]}'
    )

    kafka_metadata = {
        "offset": F.lit(2**40),
        "partition": F.length("key"),
        "timestamp": F.lit(datetime.now(UTC)),
    }
    messages = records.to_kafka(encoded, records.LINEAGE_TOPIC.name).withColumns(
        kafka_metadata
    )
    decoded = records.select_valid_topic_rows(
        records.decode_records(records.from_kafka(messages)), records.LINEAGE_TOPIC
    )
    assert rows_of(decoded.drop("seq")) == [version[1:] for version in versions]
    assert decoded.select("seq").distinct().count() == 2
