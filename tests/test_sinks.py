"""Tests that release and store writes are atomic and never delete existing data."""

import pytest

from rootline import Store, latest_release
from rootline.plans.checkpoints import checkpoint
from rootline.sinks.folders import FileSystem
from rootline.sinks.releases import publish
from rootline.sinks.store import Table
from tests.comparison import rows_of

STOCK = Table("stock", "item STRING, amount BIGINT", keys=("item",), alive="amount > 0")


def make_stock_df(spark, **amounts):
    return spark.createDataFrame(list(amounts.items()), STOCK.schema)


def test_rerun_replaces_latest_release_only_on_success(spark, tmp_path):
    def failing_writer(path):
        raise OSError("a made-up write failure")

    output_path = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        latest_release(spark, output_path)
    first_release = publish(spark, output_path, {"stock": make_stock_df(spark, nut=1)})
    with pytest.raises(OSError, match="made-up"):
        publish(
            spark,
            output_path,
            {"stock": make_stock_df(spark, nut=2), "report": failing_writer},
        )
    assert rows_of(latest_release(spark, output_path).read("stock")) == [("nut", 1)]

    publish(spark, output_path, {"stock": make_stock_df(spark, nut=3)})
    assert rows_of(latest_release(spark, output_path).read("stock")) == [("nut", 3)]
    assert rows_of(first_release.read("stock")) == [("nut", 1)]


def test_upserts_and_deletes_survive_compaction(spark, tmp_path):
    store = Store(spark, str(tmp_path), compact_every=2)
    expected = {}
    for batch_id, amounts in enumerate(
        [{"nut": 1, "bolt": 1}, {"nut": 0}, {"bolt": 5}, {"pin": 2}, {"nut": 4}]
    ):
        store.commit(batch_id, {STOCK: make_stock_df(spark, **amounts)})
        expected |= amounts
        assert dict(store.current(STOCK).collect()) == {
            item: amount for item, amount in expected.items() if amount
        }
    assert all("batch_id=4" in path for path in store.current(STOCK).inputFiles())
    assert store.log(STOCK).count() == 6


def test_failed_batch_is_not_visible_to_readers(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    failing_df = spark.range(1).selectExpr(
        "string(raise_error('a made-up failure')) AS note"
    )
    with pytest.raises(Exception, match="made-up"):
        store.commit(
            0,
            {
                STOCK: make_stock_df(spark, nut=1),
                Table("notes", "note STRING"): failing_df,
            },
            "first",
        )
    assert store.batch_ids() == []
    assert not store.is_replay("first")
    assert store.current(STOCK).isEmpty()


def test_second_writer_cannot_commit_same_batch_id(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.commit(0, {STOCK: make_stock_df(spark, nut=1)}, "first")
    with pytest.raises(FileExistsError):
        store.commit(0, {STOCK: make_stock_df(spark, nut=2)}, "second")
    assert store.is_replay("first")
    assert rows_of(store.current(STOCK)) == [("nut", 1)]


def test_every_batch_must_write_same_tables(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.commit(0, {STOCK: make_stock_df(spark, nut=1)}, "first")
    with pytest.raises(ValueError, match="keeps the tables"):
        store.commit(
            1,
            {
                STOCK: make_stock_df(spark, nut=2),
                Table("late", STOCK.schema): make_stock_df(spark, nut=2),
            },
        )
    assert store.batch_ids() == [0]


def test_compaction_bounds_read_amplification_without_rewriting_bulk_load(
    spark, tmp_path, monkeypatch
):
    seen_table = Table("seen", "seq BIGINT", sorted_by="seq")
    store = Store(spark, str(tmp_path), compact_every=3)
    bulk_load = spark.range(50_000).selectExpr(
        "md5(string(id)) AS item", "1L AS amount"
    )
    store.commit(
        0,
        {
            STOCK: bulk_load.union(make_stock_df(spark, gone=1)),
            seen_table: spark.sql("SELECT 0L AS seq"),
        },
    )
    for batch_id in range(1, 26):
        changes = spark.sql(
            f"SELECT if({batch_id} = 1, 'gone', 'nut') AS item, {batch_id - 1}L AS amount"
        )
        store.commit(
            batch_id,
            {STOCK: changes, seen_table: spark.sql(f"SELECT {batch_id}L AS seq")},
        )

    listed_dirs, names_in = [], FileSystem.names_in
    monkeypatch.setattr(
        FileSystem,
        "names_in",
        lambda fs, path: listed_dirs.append(path) or names_in(fs, path),
    )
    store = Store(spark, str(tmp_path))
    for table in (STOCK, seen_table):
        assert (
            len(
                {
                    path.rpartition("/")[0]
                    for path in store.versions(table).rows.inputFiles()
                }
            )
            <= 5
        )
    assert len(listed_dirs) <= 5 and str(tmp_path) not in listed_dirs
    assert not list(tmp_path.glob("*/stock.from-0"))
    assert rows_of(store.current(STOCK).where("length(item) < 32")) == [("nut", 24)]
    batch_df = checkpoint(
        spark.createDataFrame([(-(2**63),), (3,), (25,), (26,)], seen_table.schema)
    )
    assert rows_of(store.unlogged(seen_table, batch_df, ["seq"])) == [
        (-(2**63),),
        (26,),
    ]
