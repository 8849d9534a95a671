"""Inventory questions: stock on hand, ageing, turnover, dead stock and selling time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import calendar_days, days_between
from ..functions.stats import exact_percentiles
from .common import ratio, scalar, ts_lit


def in_stock(at: Column) -> Column:
    """A unit is on hand at ``at`` when stocked by then and not sold by then."""
    return (F.col("created_at") <= at) & (F.col("sold_at").isNull() | (F.col("sold_at") > at))


def _default_as_of(inventory: DataFrame, as_of):
    return scalar(inventory, F.max("created_at")) if as_of is None else as_of


def inventory_availability(inventory: DataFrame, as_of=None) -> DataFrame:
    """Units on hand per (warehouse, product), with warehouse subtotals and a total (a rollup)."""
    at = ts_lit(_default_as_of(inventory, as_of))
    stock = inventory.filter(in_stock(at)).select(
        F.col("product_distribution_center_id").alias("distribution_center_id"), "product_id", "cost"
    )
    rolled = stock.rollup("distribution_center_id", "product_id").agg(
        F.count(F.lit(1)).alias("units"),
        F.coalesce(F.sum("cost"), F.lit(0)).cast("decimal(20,2)").alias("stock_cost"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "product").when(F.col("_gid") == 1, "warehouse").otherwise("total")
    return rolled.select(level.alias("level"), "distribution_center_id", "product_id", "units", "stock_cost")


INVENTORY_AVAILABILITY_SQL = """
WITH a AS (SELECT max(created_at) AS t FROM inventory_items),
s AS (SELECT product_distribution_center_id AS distribution_center_id, product_id, cost FROM inventory_items
      WHERE created_at <= (SELECT t FROM a) AND (sold_at IS NULL OR sold_at > (SELECT t FROM a)))
SELECT CASE grouping(distribution_center_id, product_id) WHEN 0 THEN 'product' WHEN 1 THEN 'warehouse' ELSE 'total' END AS level,
       distribution_center_id, product_id, count(*) AS units, CAST(coalesce(sum(cost), 0) AS DECIMAL(20,2)) AS stock_cost
FROM s GROUP BY ROLLUP (distribution_center_id, product_id)
"""

AGE_BRACKETS = ["0-30", "31-90", "91-180", "over 180"]


def inventory_aging(inventory: DataFrame, as_of=None) -> DataFrame:
    """Units on hand and their cost per age bracket; all four brackets always present."""
    at = ts_lit(_default_as_of(inventory, as_of))
    age = calendar_days("created_at", at)
    bracket = F.when(age <= 30, "0-30").when(age <= 90, "31-90").when(age <= 180, "91-180").otherwise("over 180")
    stock = inventory.filter(in_stock(at)).select(bracket.alias("age_bracket"), "cost")
    counted = stock.groupBy("age_bracket").agg(F.count(F.lit(1)).alias("_units"), F.sum("cost").alias("_cost"))
    brackets = counted.sparkSession.createDataFrame([(b,) for b in AGE_BRACKETS], "age_bracket string")
    j = brackets.join(counted, "age_bracket", "left")
    units = F.coalesce("_units", F.lit(0)).cast("bigint")
    return j.select(
        "age_bracket",
        units.alias("units"),
        F.coalesce("_cost", F.lit(0)).cast("decimal(20,2)").alias("stock_cost"),
        ratio(units, F.sum(units).over(Window.partitionBy(F.lit(1)))).alias("share"),
    )


INVENTORY_AGING_SQL = """
WITH a AS (SELECT max(created_at) AS t FROM inventory_items),
s AS (SELECT date_diff('day', CAST(created_at AS DATE), CAST((SELECT t FROM a) AS DATE)) AS age, cost FROM inventory_items
      WHERE created_at <= (SELECT t FROM a) AND (sold_at IS NULL OR sold_at > (SELECT t FROM a))),
b AS (SELECT CASE WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90' WHEN age <= 180 THEN '91-180' ELSE 'over 180' END
             AS age_bracket, cost FROM s),
k AS (SELECT * FROM (VALUES ('0-30'), ('31-90'), ('91-180'), ('over 180')) t(age_bracket))
SELECT k.age_bracket, count(b.age_bracket) AS units, CAST(coalesce(sum(b.cost), 0) AS DECIMAL(20,2)) AS stock_cost,
       count(b.age_bracket) / (SELECT count(*) FROM b) AS share
FROM k LEFT JOIN b ON k.age_bracket = b.age_bracket GROUP BY k.age_bracket
"""


def inventory_turnover(inventory: DataFrame, start=None, end=None) -> DataFrame:
    """Cost of units sold in (start, end] over mean opening and closing stock cost, per category."""
    if end is None:
        end = scalar(inventory, F.max("sold_at"))
    s_lit = ts_lit(start) if start is not None else ts_lit(end) - F.expr("INTERVAL 365 DAYS")
    e_lit = ts_lit(end)
    cost = F.coalesce(F.col("cost"), F.lit(0))
    per_cat = inventory.groupBy(F.col("product_category").alias("category")).agg(
        F.sum(F.when((F.col("sold_at") > s_lit) & (F.col("sold_at") <= e_lit), cost).otherwise(0)).cast("decimal(20,2)").alias("cogs"),
        F.sum(F.when(in_stock(s_lit), cost).otherwise(0)).cast("decimal(20,2)").alias("opening_stock_cost"),
        F.sum(F.when(in_stock(e_lit), cost).otherwise(0)).cast("decimal(20,2)").alias("closing_stock_cost"),
    )
    mean = (F.col("opening_stock_cost") + F.col("closing_stock_cost")) / 2
    return per_cat.withColumn("turnover", ratio("cogs", mean))


INVENTORY_TURNOVER_SQL = """
WITH e AS (SELECT max(sold_at) AS e FROM inventory_items),
w AS (SELECT e - INTERVAL 365 DAY AS s, e FROM e)
SELECT product_category AS category,
  CAST(sum(CASE WHEN sold_at > w.s AND sold_at <= w.e THEN coalesce(cost, 0) ELSE 0 END) AS DECIMAL(20,2)) AS cogs,
  CAST(sum(CASE WHEN created_at <= w.s AND (sold_at IS NULL OR sold_at > w.s) THEN coalesce(cost, 0) ELSE 0 END) AS DECIMAL(20,2)) AS opening_stock_cost,
  CAST(sum(CASE WHEN created_at <= w.e AND (sold_at IS NULL OR sold_at > w.e) THEN coalesce(cost, 0) ELSE 0 END) AS DECIMAL(20,2)) AS closing_stock_cost,
  CAST(sum(CASE WHEN sold_at > w.s AND sold_at <= w.e THEN coalesce(cost, 0) ELSE 0 END) AS DOUBLE) /
    nullif((sum(CASE WHEN created_at <= w.s AND (sold_at IS NULL OR sold_at > w.s) THEN coalesce(cost, 0) ELSE 0 END)
          + sum(CASE WHEN created_at <= w.e AND (sold_at IS NULL OR sold_at > w.e) THEN coalesce(cost, 0) ELSE 0 END)) / 2.0, 0) AS turnover
FROM inventory_items, w GROUP BY product_category
"""


def dead_stock(inventory: DataFrame, as_of=None, days: int = 180) -> DataFrame:
    """Products holding stock older than ``days`` with no unit sold in the last ``days``."""
    at = ts_lit(_default_as_of(inventory, as_of))
    edge = at - F.expr(f"INTERVAL {int(days)} DAYS")
    units = inventory.filter(F.col("product_id").isNotNull())
    stale = F.col("created_at") < edge
    per_product = units.groupBy("product_id").agg(
        F.count_if(in_stock(at) & stale).alias("stale_units"),
        F.sum(F.when(in_stock(at) & stale, F.col("cost"))).alias("_stale_cost"),
        F.min(F.when(in_stock(at) & stale, F.col("created_at"))).alias("oldest_stocked_at"),
        F.count_if((F.col("sold_at") > edge) & (F.col("sold_at") <= at)).alias("_recent_sales"),
    )
    return per_product.filter((F.col("stale_units") > 0) & (F.col("_recent_sales") == 0)).select(
        "product_id", "stale_units", F.coalesce("_stale_cost", F.lit(0)).cast("decimal(20,2)").alias("stale_cost"), "oldest_stocked_at"
    )


DEAD_STOCK_SQL = """
WITH a AS (SELECT max(created_at) AS t FROM inventory_items),
u AS (SELECT i.*, (SELECT t FROM a) AS t FROM inventory_items i WHERE product_id IS NOT NULL),
f AS (SELECT *, created_at <= t AND (sold_at IS NULL OR sold_at > t) AND created_at < t - INTERVAL 180 DAY AS old FROM u)
SELECT product_id, count(*) FILTER (WHERE old) AS stale_units,
       CAST(coalesce(sum(cost) FILTER (WHERE old), 0) AS DECIMAL(20,2)) AS stale_cost,
       min(created_at) FILTER (WHERE old) AS oldest_stocked_at
FROM f GROUP BY product_id
HAVING count(*) FILTER (WHERE old) > 0
   AND count(*) FILTER (WHERE sold_at > t - INTERVAL 180 DAY AND sold_at <= t) = 0
"""


def selling_duration(inventory: DataFrame) -> DataFrame:
    """Days from stocking to sale per category: count, mean, exact median, min and max."""
    sold = inventory.filter(F.col("created_at").isNotNull() & F.col("sold_at").isNotNull()).select(
        F.col("product_category").alias("category"), days_between("created_at", "sold_at").alias("days")
    )
    basic = sold.groupBy("category").agg(
        F.count(F.lit(1)).alias("units"), F.avg("days").alias("mean_days"), F.min("days").alias("min_days"), F.max("days").alias("max_days")
    )
    med = exact_percentiles(sold, ["category"], "days", {"median_days": 0.5})
    return basic.join(med, basic["category"].eqNullSafe(med["category"])).select(
        basic["category"], "units", "mean_days", "median_days", "min_days", "max_days"
    )


SELLING_DURATION_SQL = """
WITH d AS (SELECT product_category AS category, (epoch_us(sold_at) - epoch_us(created_at)) / 86400000000.0 AS days
           FROM inventory_items WHERE created_at IS NOT NULL AND sold_at IS NOT NULL)
SELECT category, count(*) AS units, avg(days) AS mean_days, quantile_cont(days, 0.5) AS median_days,
       min(days) AS min_days, max(days) AS max_days FROM d GROUP BY category
"""


def products_without_sales(products: DataFrame, items: DataFrame, start=None, end=None) -> DataFrame:
    """Catalogue products with no order line (from ``start`` on and before ``end``, where given); any line status counts."""
    lines = items.filter(F.col("product_id").isNotNull())
    if start is not None:
        lines = lines.filter(F.col("created_at") >= ts_lit(start))
    if end is not None:
        lines = lines.filter(F.col("created_at") < ts_lit(end))
    sold = lines.select(F.col("product_id").alias("_pid"))
    return products.join(sold, products["id"] == sold["_pid"], "left_anti").select(
        F.col("id").alias("product_id"), "name", "category", "brand"
    )


PRODUCTS_WITHOUT_SALES_SQL = """
SELECT id AS product_id, name, category, brand FROM products p
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.product_id = p.id)
"""


def warehouse_utilization(inventory: DataFrame) -> DataFrame:
    """Month-end stock per centre over that centre's own peak month-end stock.

    Each unit becomes a +1 movement in its stocking month and a -1 in its sale
    month (none when sold no later than its stocking month); movements are
    summed per (centre, month), a table bounded by centres x months, and a
    running sum over that small table gives month-end stock.
    """
    units = inventory.filter(F.col("created_at").isNotNull()).select(
        F.col("product_distribution_center_id").alias("distribution_center_id"),
        F.trunc(F.to_date("created_at"), "MM").alias("_in"),
        F.trunc(F.to_date("sold_at"), "MM").alias("_out"),
    )
    counts = units.filter(F.col("_out").isNull() | (F.col("_out") > F.col("_in")))
    moves = counts.select("distribution_center_id", F.col("_in").alias("month"), F.lit(1).alias("_d")).unionByName(
        counts.filter(F.col("_out").isNotNull()).select("distribution_center_id", F.col("_out").alias("month"), F.lit(-1).alias("_d"))
    )
    deltas = moves.groupBy("distribution_center_id", "month").agg(F.sum("_d").alias("_delta"))
    bounds = units.agg(F.min("_in").alias("lo"), F.greatest(F.max("_in"), F.max("_out")).alias("hi")).first()
    centres = units.select("distribution_center_id").distinct()
    grid = centres.select(
        "distribution_center_id",
        F.explode(F.sequence(F.lit(bounds["lo"]), F.lit(bounds["hi"]), F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    j = grid.join(
        deltas, (grid["distribution_center_id"].eqNullSafe(deltas["distribution_center_id"])) & (grid["month"] == deltas["month"]), "left"
    ).select(grid["distribution_center_id"], grid["month"], F.coalesce("_delta", F.lit(0)).alias("_delta"))
    w = Window.partitionBy("distribution_center_id").orderBy("month")
    closing = j.withColumn("closing_units", F.sum("_delta").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint"))
    peak = F.max("closing_units").over(Window.partitionBy("distribution_center_id"))
    return closing.select(
        "distribution_center_id", "month", "closing_units", peak.alias("peak_units"), ratio("closing_units", peak).alias("utilization")
    )


WAREHOUSE_UTILIZATION_SQL = """
WITH u AS (SELECT product_distribution_center_id AS w, created_at, sold_at FROM inventory_items WHERE created_at IS NOT NULL),
b AS (SELECT CAST(date_trunc('month', min(created_at)) AS DATE) AS lo,
             CAST(date_trunc('month', greatest(max(created_at), coalesce(max(sold_at), max(created_at)))) AS DATE) AS hi FROM u),
m AS (SELECT CAST(unnest(generate_series((SELECT lo FROM b), (SELECT hi FROM b), INTERVAL 1 MONTH)) AS DATE) AS month),
ws AS (SELECT DISTINCT w FROM u),
c AS (SELECT ws.w, m.month, count(u.created_at) AS closing FROM ws CROSS JOIN m
      LEFT JOIN u ON u.w IS NOT DISTINCT FROM ws.w AND u.created_at < m.month + INTERVAL 1 MONTH
       AND (u.sold_at IS NULL OR u.sold_at >= m.month + INTERVAL 1 MONTH)
      GROUP BY ws.w, m.month)
SELECT w AS distribution_center_id, month, closing AS closing_units, max(closing) OVER (PARTITION BY w) AS peak_units,
       closing / nullif(max(closing) OVER (PARTITION BY w), 0) AS utilization
FROM c
"""


def stock_ledger(inventory: DataFrame) -> DataFrame:
    """Running stock per centre, product and day with a receipt or sale, and how long it then stood empty.

    Units are counted per day before the running total, so a product's window
    holds at most one row a day however many units it moved. Units without a
    stocking time are left out.
    """
    dated = inventory.filter(F.col("created_at").isNotNull())
    received = F.struct(F.to_date("created_at").alias("date"), F.lit(1).alias("received"), F.lit(0).alias("sold"))
    sold = F.struct(F.to_date("sold_at").alias("date"), F.lit(0).alias("received"), F.lit(1).alias("sold"))
    place = ["distribution_center_id", "product_id"]
    moves = dated.select(F.col("product_distribution_center_id").alias(place[0]), place[1], F.explode(F.array(received, sold)).alias("move"))
    days = moves.select(*place, "move.*").filter("date IS NOT NULL").groupBy(*place, "date").agg(F.sum("received").alias("received"), F.sum("sold").alias("sold"))
    last = F.lit(scalar(dated, F.to_date(F.greatest(F.max("created_at"), F.max("sold_at"))))).cast("date")
    along = Window.partitionBy(*place).orderBy("date")
    ledger = days.withColumn("on_hand", F.sum(F.col("received") - F.col("sold")).over(along)).withColumn("until", F.coalesce(F.lead("date").over(along), last))
    empty = F.when(F.col("on_hand") > 0, 0).otherwise(F.date_diff("until", "date")).cast("bigint")
    return ledger.select(*place, "date", "received", "sold", "on_hand", empty.alias("days_empty"))


STOCK_LEDGER_SQL = """
WITH m AS (SELECT product_distribution_center_id AS distribution_center_id, product_id, CAST(created_at AS DATE) AS date, 1 AS r, 0 AS s
           FROM inventory_items WHERE created_at IS NOT NULL
           UNION ALL SELECT product_distribution_center_id, product_id, CAST(sold_at AS DATE), 0, 1
           FROM inventory_items WHERE created_at IS NOT NULL AND sold_at IS NOT NULL),
d AS (SELECT distribution_center_id, product_id, date, sum(r) AS received, sum(s) AS sold FROM m GROUP BY 1, 2, 3),
h AS (SELECT *, sum(received - sold) OVER w AS on_hand, lead(date) OVER w AS next_date, max(date) OVER () AS last_date
      FROM d WINDOW w AS (PARTITION BY distribution_center_id, product_id ORDER BY date))
SELECT distribution_center_id, product_id, date, received, sold, on_hand,
       CASE WHEN on_hand > 0 THEN 0 ELSE date_diff('day', date, coalesce(next_date, last_date)) END AS days_empty
FROM h
"""
