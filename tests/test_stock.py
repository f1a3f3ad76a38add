"""Tests that stock aggregation reads each batch once and only processes nodes that have stock."""

from datetime import UTC, datetime

import pytest
from pyspark import StorageLevel

from rootline import ROOT, Store, schemas
from rootline.jobs.maintenance import QUARANTINE
from rootline.plans.checkpoints import read_once
from rootline.sources.logs import stream_log
from rootline.streaming import stock
from tests.brute_force import parse_edges
from tests.comparison import rows_of
from tests.messy_tables import write_rows

NOON = datetime(2024, 1, 5, 12, tzinfo=UTC)
EDGES = parse_edges("A R, B A, C B, D R, E D, - A, B D, F F, X A")
# Each batch holds edge updates and stock updates as (update_id, node_id, quantity). The data includes
# duplicates, nulls and a stock update that arrives before its node exists.
BATCHES = [
    (
        EDGES[:6] * 2,
        [
            (1, "C", 5),
            (1, "C", 5),
            (2, "B", None),
            (3, None, 7),
            (4, "X", 2),
            (5, "D", 1),
        ],
    ),
    (EDGES[5:], [(1, "C", 5), (6, "B", -3), (7, ROOT, 1), (8, "A", 4), (9, "Y", 1)]),
    ([], []),
]


@pytest.mark.usefixtures("either_plan")
def test_each_batch_is_read_once_and_only_nodes_with_stock_are_compared(
    spark, tmp_path, monkeypatch
):
    compared_ids, original = [], stock._shifts
    monkeypatch.setattr(
        stock,
        "_shifts",
        lambda df: compared_ids.append(rows_of(df.select("id"))) or original(df),
    )
    log_schemas = {"edges": schemas.EDGE_LOG, "stock": schemas.STOCK_UPDATES}
    input_row_counts = []
    for batch_id, batch in enumerate(BATCHES):
        for (name, schema), rows in zip(log_schemas.items(), batch, strict=True):
            write_rows(
                tmp_path / name / f"{batch_id}.parquet",
                [(*row, NOON) for row in rows],
                schema,
            )
        streams = (
            stream_log(spark, f"{tmp_path}/{name}", schema)
            for name, schema in log_schemas.items()
        )
        query = stock.total_category_stock(
            *streams, f"{tmp_path}/store", f"{tmp_path}/checkpoint"
        )
        query.awaitTermination()
        input_row_counts.append(
            sum(progress.numInputRows for progress in query.recentProgress)
        )

    store = Store(spark, f"{tmp_path}/store")
    expected_totals = [
        ("A", 2, 6, 2),
        ("B", 3, 2, 1),
        ("C", 1, 5, 1),
        ("D", 4, 3, 2),
        ("X", 1, 2, 1),
        ("Y", 1, 1, 1),
    ]
    assert rows_of(store.current(stock.TOTALS)) == expected_totals
    assert rows_of(store.log(QUARANTINE).select("seq", "reason")) == [
        (6, "null_child"),
        (8, "self_parent"),
    ]
    assert rows_of(store.log(stock.REJECTED_STOCK_UPDATES).select("update_id")) == [
        (3,),
        (7,),
    ]
    assert input_row_counts == [
        len(edges) + len(stock_updates) for edges, stock_updates in BATCHES
    ]
    assert ["".join(node for node, in nodes) for nodes in compared_ids] == [
        "BCDX",
        "ABCXY",
        "",
    ]


@pytest.mark.parametrize("level", [StorageLevel.NONE, StorageLevel.MEMORY_ONLY])
def test_read_once_restores_storage_level_and_session_config(spark, level):
    df = spark.range(7) if level == StorageLevel.NONE else spark.range(7).persist(level)
    with read_once(df) as cached_df:
        assert cached_df.count() == 7 and cached_df.storageLevel != StorageLevel.NONE
    assert df.storageLevel == level
    assert spark.conf.get("spark.sql.inMemoryColumnarStorage.compressed") == "true"
    df.unpersist()
