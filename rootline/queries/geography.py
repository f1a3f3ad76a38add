"""Queries that model regions, nations, customers, suppliers and orders as one hierarchy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rootline.functions.paths import detached_lineage
from rootline.operators.lineage import resolve_edges
from rootline.operators.rollup import roll_up, with_parent_share
from rootline.plans.checkpoints import new_scratch_path
from rootline.queries.dataset import path_columns, table
from rootline.queries.shared_sql import PATH_COLUMNS, resolution_subquery
from rootline.sinks.releases import publish
from rootline.sources.foreign_keys import Level, build_foreign_key_edges, node_id
from rootline.sources.logs import as_edge_log


def geo_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the foreign keys as an edge log and resolve each row's path from its region."""
    levels = [
        *_customer_levels(spark, data_dir),
        Level(
            table(spark, data_dir, "supplier"),
            node_id("s:", "s_suppkey"),
            node_id("n:", "s_nationkey"),
        ),
        Level(
            table(spark, data_dir, "orders"),
            node_id("o:", "o_orderkey"),
            node_id("c:", "o_custkey"),
        ),
    ]
    release = publish(
        spark,
        new_scratch_path(spark, "geography"),
        {"edge_log": as_edge_log(build_foreign_key_edges(levels))},
    )
    return resolve_edges(release.read("edge_log")).select("id", *path_columns())


GEO_LINEAGE_SQL = f"""
WITH keys AS (
  SELECT 0 AS seq, 'r:' || r_regionkey AS child_id, NULL AS parent_id FROM region
  UNION ALL SELECT 0, 'n:' || n_nationkey, 'r:' || n_regionkey FROM nation
  UNION ALL SELECT 0, 'c:' || c_custkey, 'n:' || c_nationkey FROM customer
  UNION ALL SELECT 0, 's:' || s_suppkey, 'n:' || s_nationkey FROM supplier
  UNION ALL SELECT 0, 'o:' || o_orderkey, 'c:' || o_custkey FROM orders)
SELECT id, {PATH_COLUMNS} FROM {resolution_subquery("keys")}"""


def geo_order_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up order counts and values to every ancestor, with each node's share of its parent's orders."""
    lineage_df = resolve_edges(
        build_foreign_key_edges(_customer_levels(spark, data_dir))
    )
    orders_by_customer = (
        table(spark, data_dir, "orders").dropna(subset="o_custkey").groupBy("o_custkey")
    )
    totals_df = orders_by_customer.agg(
        F.count("*").alias("n_orders"), F.sum("o_totalprice").alias("total_price")
    )
    enriched_df = totals_df.withColumn("id", node_id("c:", "o_custkey")).join(
        lineage_df, "id", "left"
    )
    enriched_df = enriched_df.withColumn(
        "parents", F.coalesce("parents", detached_lineage())
    )
    return with_parent_share(
        roll_up(enriched_df, n_orders=F.sum, total_price=F.sum), "n_orders"
    )


GEO_ORDER_ROLLUP_SQL = """
WITH placed AS (
  SELECT o_totalprice, unnest(['c:' || o_custkey, 'n:' || c_nationkey, 'r:' || n_regionkey]) AS id,
         unnest(['n:' || c_nationkey, 'r:' || n_regionkey, NULL]) AS parent_id
  FROM orders LEFT JOIN customer ON c_custkey = o_custkey LEFT JOIN nation ON n_nationkey = c_nationkey),
totals AS (
  SELECT id, parent_id, count(*) AS n_orders, sum(o_totalprice) AS total_price
  FROM placed WHERE id IS NOT NULL GROUP BY ALL)
SELECT t.*, t.n_orders / p.n_orders AS parent_share FROM totals t LEFT JOIN totals p ON p.id = t.parent_id"""


def _customer_levels(spark: SparkSession, data_dir: str) -> list[Level]:
    return [
        Level(table(spark, data_dir, "region"), node_id("r:", "r_regionkey")),
        Level(
            table(spark, data_dir, "nation"),
            node_id("n:", "n_nationkey"),
            node_id("r:", "n_regionkey"),
        ),
        Level(
            table(spark, data_dir, "customer"),
            node_id("c:", "c_custkey"),
            node_id("n:", "c_nationkey"),
        ),
    ]
