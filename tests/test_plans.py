"""Test that the skew-safe joins and windows match their standard Spark equivalents and split hot keys."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from rootline import EdgeHistory, resolve_lineage, schemas
from rootline.operators.children import versions_by_parent
from rootline.plans import settings
from rootline.plans.checkpoints import checkpoint, new_scratch_path, temporary_tables
from rootline.plans.joins import lookup_join, restrict, salted_join
from rootline.plans.ordering import KeyedWindow, with_global_running_total, range_index
from rootline.plans.skew import find_hot_keys
from rootline.sources.logs import read_log
from tests.brute_force import (
    collect_lineage_dict,
    edge_log,
    compute_lineages,
    generate_random_edge_log,
)
from tests.comparison import rows_of
from tests.conftest import session_settings

N_ROWS = 90_000


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(left, right):
    assert left.count() == right.count()
    assert left.exceptAll(right.select(*left.columns)).isEmpty()


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with a third of its rows on one key and unevenly distributed ``seq`` values."""
    key_expr = "if(id % 3 = 0, 'hot', 'k' || id % 1000) AS key"
    return spark.range(N_ROWS).selectExpr(
        key_expr, "id * id * id AS seq", "nullif(id % 5, 0) AS value"
    )


def test_find_hot_keys_detects_only_skewed_key(skewed):
    hot_keys = find_hot_keys(skewed, ["key"])
    assert rows_of(skewed.where(hot_keys.match(["key"])).select("key").distinct()) == [
        ("hot",)
    ]
    assert not find_hot_keys(skewed, ["seq"])


def test_hot_key_is_split_into_small_ranges(skewed):
    keyed_window = KeyedWindow.of(skewed, "key", "seq")
    range_sizes = (
        skewed.where("key = 'hot'")
        .groupBy(range_index("seq", keyed_window.cuts))
        .count()
    )
    assert range_sizes.agg(F.max("count")).first()[0] < N_ROWS / 30


def test_split_windows_match_standard_windows(skewed):
    keyed_window = KeyedWindow.of(skewed, "key", "seq")
    window = Window.partitionBy("key").orderBy("seq")
    with_duplicates = skewed.union(skewed.where("seq % 7 = 0"))
    assert_same_rows(
        keyed_window.previous(with_duplicates, other="value"),
        skewed.withColumn("other", F.lag("value").over(window)),
    )
    assert_same_rows(
        keyed_window.following(skewed, other="value"),
        skewed.withColumn("other", F.lead("value").over(window)),
    )
    assert_same_rows(
        keyed_window.running_total(skewed, "n", F.lit(1)),
        skewed.withColumn("n", F.count("*").over(window)),
    )


def test_heavily_duplicated_row_is_deduplicated_before_window(skewed):
    with_duplicates = skewed.union(skewed.limit(40_000).selectExpr("'k1'", "1L", "1L"))
    keyed_window = KeyedWindow.of(with_duplicates, "key", "seq")
    expected = skewed.withColumn(
        "other", F.lag("value").over(Window.partitionBy("key").orderBy("seq"))
    )
    assert keyed_window.has_hot_copies
    assert_same_rows(keyed_window.previous(with_duplicates, other="value"), expected)


def test_global_running_total_numbers_rows_across_ranges(skewed):
    numbered = with_global_running_total(skewed, "seq", "n", F.lit(1))
    assert numbered.where("seq = (n - 1) * (n - 1) * (n - 1)").count() == N_ROWS


def test_salting_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = skewed.select("key").distinct().hint("merge")
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_conf):
        joined = salted_join(
            skewed, lookup_df, ["key"], find_hot_keys(skewed, ["key"]), "inner"
        )
        partition_sizes = [
            row["count"]
            for row in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == N_ROWS
    assert max(partition_sizes) < N_ROWS / 6


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, skewed, how):
    df = skewed.withColumn("key", F.nullif("key", F.lit("k1")))
    lookup_df = spark.range(500).selectExpr(
        "if(id = 0, 'hot', 'k' || id) AS key", "id AS found"
    )
    assert_same_rows(
        lookup_join(df, checkpoint(lookup_df), ["key"], how),
        df.join(lookup_df, "key", how),
    )


def test_lookup_is_broadcast_only_when_measured_size_is_within_threshold(spark, skewed):
    lookup = checkpoint(
        spark.range(100).selectExpr(
            "'k' || id AS key", "array_repeat(repeat('x', 100), 10) AS path"
        )
    )
    assert lookup.rows == 100
    assert 100_000 < lookup.size < 150_000
    assert "BroadcastHashJoin" in get_executed_plan(
        lookup_join(skewed, lookup, ["key"])
    )
    for broadcast_conf in (
        {settings.BROADCAST_BYTES: "100000"},
        {"spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        with session_settings(spark, broadcast_conf):
            assert "Broadcast" not in get_executed_plan(
                lookup_join(skewed, lookup, ["key"])
            )


def test_restrict_shuffles_keys_above_broadcast_threshold(spark):
    filter_keys = checkpoint(
        spark.range(0, N_ROWS, 30).selectExpr("'node ' || id AS key")
    )
    with session_settings(spark, {settings.BROADCAST_BYTES: "20000"}):
        filtered = restrict(
            spark.range(N_ROWS).selectExpr("'node ' || id AS key"), filter_keys
        )
    assert "Broadcast" not in get_executed_plan(filtered)
    assert_same_rows(filtered, filter_keys.df)


def test_hot_key_threshold_scales_with_rows_per_partition(spark):
    df = spark.range(3_000_000).selectExpr("if(id < 1000, 0, id) AS key")
    with session_settings(
        spark, {settings.HOT_KEY_ROWS: "500"}
    ), pytest.MonkeyPatch.context() as monkeypatch:
        assert not find_hot_keys(df, ["key"])
        monkeypatch.setattr(settings, "shuffle_partitions", lambda _: 100_000)
        assert len(find_hot_keys(df, ["key"]).hashes) == 1


def test_parent_with_few_large_versions_is_split(spark):
    children_expr = (
        "cast(sequence(id, if(id < 24, 2000, id)) AS ARRAY<STRING>) AS children"
    )
    versions = spark.range(100).selectExpr(
        "id AS seq", "if(id < 24, 'wide', 'narrow') AS parent_id", children_expr
    )
    keyed_window = versions_by_parent(versions)
    assert rows_of(
        versions.where(keyed_window.hot.match(["parent_id"]))
        .select("parent_id")
        .distinct()
    ) == [("wide",)]
    assert len(keyed_window.cuts) >= 8


def test_temporary_tables_deletes_only_tables_written_in_scope(spark):
    retained_df = checkpoint(spark.range(3), as_table=True).df
    with temporary_tables(spark):
        temp_files = checkpoint(spark.range(3), as_table=True).df.inputFiles()
    assert temp_files and not any(
        Path(urlparse(path).path).exists() for path in temp_files
    )
    assert retained_df.count() == 3


def test_current_edges_uses_one_shuffle_with_column_pruning_and_filter_pushdown(
    spark, sample_dir
):
    plan = get_executed_plan(
        EdgeHistory.of(
            read_log(spark, f"{sample_dir}/edge_log.parquet", schemas.EDGE_LOG)
        ).current_edges()
    )
    assert plan.count("Exchange") == 1
    assert "sent_at" not in plan
    assert "PushedFilters: [IsNotNull(child_id)" in plan


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "anything")


def test_task_retries_do_not_affect_results_or_metrics(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a made-up task failure")

    rows = generate_random_edge_log(seed=7, n_hierarchies=20, n_updates=10)
    log = edge_log(spark, rows)
    flaky_log = log.mapInArrow(fail_first_attempt, log.schema)
    assert checkpoint(flaky_log).rows == len(rows)
    assert collect_lineage_dict(resolve_lineage(flaky_log)) == compute_lineages(rows)
