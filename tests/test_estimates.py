"""Test that sketch estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from rootline.operators import estimates
from rootline.queries import activity
from rootline.queries.shared_sql import RESERVED, WITH_HISTORY
from tests.comparison import rows_of, fetch_sql_rows

EXACT_DESCENDANTS_SQL = f"""
SELECT above, count(DISTINCT id) FROM (SELECT id, unnest(parents) AS above FROM lineage_log)
WHERE above NOT IN {RESERVED} GROUP BY above"""

EXACT_TENURES_SQL = f"""{WITH_HISTORY}
SELECT CASE new_parent_id WHEN '__root__' THEN 'top_level' WHEN '__undefined__' THEN 'detached' ELSE 'placed' END,
       list(seconds ORDER BY seconds)
FROM (SELECT *, (lead(epoch_us(sent_at)) OVER (PARTITION BY child_id ORDER BY seq) - epoch_us(sent_at)) / 1e6 AS seconds
      FROM moves)
WHERE seconds IS NOT NULL GROUP BY ALL"""


@pytest.fixture(params=["medium_dir", "messy_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_descendant_estimate_is_within_tolerance(spark, data_dir):
    estimated = dict(activity.approx_descendants_ever(spark, data_dir).collect())
    assert estimated == pytest.approx(
        dict(fetch_sql_rows(EXACT_DESCENDANTS_SQL, data_dir)), rel=0.03
    )


def test_descendant_estimate_at_high_cardinality(spark):
    versions = spark.range(600_000).selectExpr(
        "string(id % 200000) AS id", "array('top') AS parents"
    )
    assert rows_of(estimates.estimate_distinct_descendants(versions)) == [
        ("top", pytest.approx(200_000, rel=0.03))
    ]


@pytest.mark.parametrize("n_nodes", [5_000, 20_000, 50_000])
def test_descendant_estimate_is_unaffected_by_duplicates_and_partitioning(
    spark, n_nodes
):
    def estimate(n_copies: int, n_partitions: int) -> int:
        df = spark.range(0, n_copies * n_nodes, 1, n_partitions).selectExpr(
            f"id % {n_nodes} AS id"
        )
        return estimates.estimate_distinct_descendants(
            df.selectExpr("id", "array('top') AS parents")
        ).first()[1]

    assert (
        estimate(1, 1)
        == estimate(2, 2)
        == estimate(3, 7)
        == pytest.approx(n_nodes, rel=0.03)
    )


def test_tenure_quantiles_are_within_rank_tolerance(spark, data_dir):
    tenures = dict(fetch_sql_rows(EXACT_TENURES_SQL, data_dir))
    quantiles = rows_of(activity.approx_tenure_quantiles(spark, data_dir))
    assert [row[:2] for row in quantiles] == [
        (kind, pct) for kind in sorted(tenures) for pct in (50, 90, 99)
    ]
    for kind, pct, n_tenures, seconds in quantiles:
        assert n_tenures == len(tenures[kind])
        min_rank = bisect_left(tenures[kind], seconds) + 1
        max_rank = bisect_right(tenures[kind], seconds)
        tolerance = 1 + n_tenures / 5_000
        assert min_rank <= max_rank
        assert min_rank - tolerance <= n_tenures * pct / 100 <= max_rank + tolerance


def test_finds_hot_parent_at_threshold_among_many_rare_parents(spark):
    parent_expr = "CASE WHEN id % 1000 = 0 THEN 'just' WHEN id % 1000 = 1 AND id > 1 THEN 'almost' ELSE string(id) END"
    assert rows_of(
        estimates.find_hot_parents(
            spark.range(200_000).selectExpr(f"{parent_expr} AS parent_id")
        )
    ) == [("just", 200)]
