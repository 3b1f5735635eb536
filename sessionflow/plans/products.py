"""Product jobs over the main delivery: co-session pairs and their rank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionflow.operators import products as P
from sessionflow.operators import recommendations as R
from sessionflow.plans import sql as Q
from sessionflow.sources import load_table, shared_dir

UC = ("user_id", "category")


def _session_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.session_products(load_table(spark, data_dir, "shop_events"), UC)


def product_co_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products in the same user-and-category session, with counts."""
    return P.co_session_pairs(_session_products(spark, data_dir), UC)


def product_co_session_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of products within their category over the co-session graph."""
    shared_dir(spark)
    # Both the pairs and the list of products need them.
    sp = _session_products(spark, data_dir).checkpoint()
    pairs = P.co_session_pairs(sp, UC)
    return P.co_session_rank(pairs, sp.select("category", "product"))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that each user is likely to open next, best first."""
    return R.recommend_products(_session_products(spark, data_dir).checkpoint())


_SESSION_PRODUCTS_SQL = f"""(SELECT DISTINCT category, user_id, s_start, product
    FROM {Q.tagged_sql(Q.valid_sql('shop_events', ('user_id', 'category', 'product')), UC)})"""

PRODUCT_CO_SESSIONS_SQL = f"""
SELECT a.category, a.product AS product_a, b.product AS product_b, count(*) AS sessions
FROM {_SESSION_PRODUCTS_SQL} a JOIN {_SESSION_PRODUCTS_SQL} b
  ON a.category = b.category AND a.user_id = b.user_id AND a.s_start = b.s_start AND a.product < b.product
GROUP BY ALL
"""
