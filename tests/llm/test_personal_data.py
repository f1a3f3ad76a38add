"""Tests that patterns bootstrapped from seeds detect PII in unseen formats. All addresses and numbers are synthetic."""

from rootline.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)
from tests.llm.corpora import documents


def collect_discovered_pii(spark, rows, **options):
    texts = dict(rows)
    spans_df = find_personal_data(documents(spark, rows), **options).selectExpr(
        "doc_id", "inline(spans)"
    )
    return {
        texts[span.doc_id][span.start : span.end]: span.kind
        for span in spans_df.collect()
        if span.pattern
    }


def test_bootstrapping_learns_patterns_iteratively_without_false_positives(spark):
    local_numbers = [f"(020) 7946 0{n:03}" for n in range(30)]
    texts = [f"Please ring me on +44 20 7946 1{n:03}." for n in range(400)]
    texts += [
        f"Please ring me on {number}.\nOur fax: {number}" for number in local_numbers
    ] + ["Our fax: 555.0100.77"]
    texts += [f"See order AB-{n:06} below" for n in range(3_000)] + [
        "See order +1 555 010 9999 below"
    ] * 500
    rows = list(enumerate(texts))
    assert collect_discovered_pii(
        spark, rows, bootstrap=BootstrapConfig(rounds=1)
    ) == dict.fromkeys(local_numbers, "phone_like")
    assert collect_discovered_pii(spark, rows) == dict.fromkeys(
        [*local_numbers, "555.0100.77"], "phone_like"
    )


def test_learns_new_pii_kind_from_custom_seeds(spark):
    texts = [f"badge B{n:07} issued" for n in range(41)] + [
        f"room R{n:07} booked" for n in range(200)
    ]
    seeds = spark.createDataFrame(
        [("badge", f"B{n:07}") for n in range(40)], "kind STRING, value STRING"
    )
    assert collect_discovered_pii(spark, list(enumerate(texts)), seeds=seeds) == {
        "B0000040": "badge_like"
    }


def test_redacts_pii_and_preserves_long_character_runs(spark):
    long_text = "a" * 300_000 + " " + "7" * 300_000 + " x" + " 1" * 100_000 + " @"
    rows = [
        (1, "😀 a@example.com and 10.0.0.1!"),
        (2, None),
        (3, long_text),
        (None, "+378282246310005"),
    ]
    docs = documents(spark, rows + rows[:1])
    redacted_df = redact_personal_data(docs)
    assert redacted_df.dtypes == docs.dtypes
    expected = [(1, "😀 [EMAIL] and [IP]!", 19)] * 2 + [
        (2, None, 0),
        (3, long_text, len(long_text)),
        (None, "[PHONE][CARD]", 13),
    ]
    assert (
        sorted(
            map(tuple, redacted_df.select("doc_id", "text", "n_chars").collect()),
            key=str,
        )
        == expected
    )
