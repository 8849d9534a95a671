"""Market-basket questions: products bought together and frequent product sets.

Both use Spark MLlib's FP-growth, a distributed algorithm that grows
frequent sets from per-item conditional baskets instead of emitting every
pair of every basket.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def baskets(items: DataFrame) -> DataFrame:
    """(order_id, items): the distinct non-NULL products of each order with at least one."""
    lines = items.filter(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    return lines.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("items"))


def frequent_sets(basket_df: DataFrame, min_orders: int, n_baskets: int) -> DataFrame:
    """(items sorted, size, orders) for every product set in at least ``min_orders`` baskets."""
    if n_baskets == 0:
        return basket_df.sparkSession.createDataFrame([], "items array<bigint>, size int, orders bigint")
    # FP-growth keeps sets whose count reaches ceil(min_support * n); half an order of slack keeps that at min_orders.
    support = max(min_orders - 0.5, 0.5) / n_baskets
    model = FPGrowth(itemsCol="items", minSupport=min(support, 1.0), minConfidence=1.0).fit(basket_df)
    sets = model.freqItemsets
    return sets.select(F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"), F.col("freq").alias("orders")).filter(
        F.col("orders") >= min_orders
    )


def frequent_product_sets(items: DataFrame, min_orders: int = 5) -> DataFrame:
    """Every product set contained in at least ``min_orders`` baskets, with its support."""
    b = baskets(items).cache()
    n = b.count()
    out = frequent_sets(b, min_orders, n)
    return out.withColumn("support", F.col("orders") / F.lit(float(n)) if n else F.lit(None).cast("double"))


def products_bought_together(items: DataFrame, min_orders: int = 2) -> DataFrame:
    """Product pairs (a < b) in at least ``min_orders`` baskets, with support, confidence and lift."""
    b = baskets(items).cache()
    n = b.count()
    sets = frequent_sets(b, min_orders, n)
    pairs = sets.filter(F.col("size") == 2).select(
        F.col("items")[0].alias("product_a"), F.col("items")[1].alias("product_b"), "orders"
    )
    singles = sets.filter(F.col("size") == 1).select(F.col("items")[0].alias("_p"), F.col("orders").alias("_c"))
    sa = singles.select(F.col("_p").alias("_pa"), F.col("_c").alias("_ca"))
    sb = singles.select(F.col("_p").alias("_pb"), F.col("_c").alias("_cb"))
    j = pairs.join(sa, pairs["product_a"] == sa["_pa"]).join(sb, pairs["product_b"] == sb["_pb"])
    nn = F.lit(float(max(n, 1)))
    support = F.col("orders") / nn
    return j.select(
        "product_a", "product_b", "orders", support.alias("support"),
        (F.col("orders") / F.col("_ca")).alias("confidence_a_b"), (F.col("orders") / F.col("_cb")).alias("confidence_b_a"),
        (support / ((F.col("_ca") / nn) * (F.col("_cb") / nn))).alias("lift"),
    )


# Reference SQL (DuckDB): product pairs in at least two baskets, by a self join (fine for a test oracle).
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
s AS (SELECT product_id, count(*) AS c FROM b GROUP BY 1),
p AS (SELECT x.product_id AS a, y.product_id AS b, count(*) AS o FROM b x JOIN b y
      ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT p.a AS product_a, p.b AS product_b, p.o AS orders, p.o / n.n AS support, p.o / sa.c AS confidence_a_b,
       p.o / sb.c AS confidence_b_a, (p.o / n.n) / ((sa.c / n.n) * (sb.c / n.n)) AS lift
FROM p CROSS JOIN n JOIN s sa ON sa.product_id = p.a JOIN s sb ON sb.product_id = p.b
"""


# Reference SQL (DuckDB): sets grown one product at a time while at least five baskets hold them
# (a recursive search, fine for a test oracle).
FREQUENT_PRODUCT_SETS_SQL = """
WITH RECURSIVE b AS (SELECT order_id, list(DISTINCT product_id) AS basket FROM order_items
                     WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY order_id),
single AS (SELECT p FROM (SELECT unnest(basket) AS p FROM b) GROUP BY p HAVING count(*) >= 5),
sets(items) AS (
  SELECT [p] FROM single
  UNION ALL
  SELECT list_append(s.items, x.p) FROM sets s JOIN single x ON x.p > s.items[len(s.items)]
  WHERE (SELECT count(*) FROM b WHERE list_has_all(b.basket, list_append(s.items, x.p))) >= 5
)
SELECT items, CAST(len(items) AS INTEGER) AS size,
       (SELECT count(*) FROM b WHERE list_has_all(b.basket, sets.items)) AS orders,
       (SELECT count(*) FROM b WHERE list_has_all(b.basket, sets.items)) / (SELECT count(*) FROM b) AS support
FROM sets
"""
