"""Resumable replay of the raw layer into the operational layer.

Each step takes the next pages of users in signup order (created_at, NULLs
last, then id) and moves their users, all their orders, those orders' lines,
the users' events and the stock they need. The final tables do not depend on
how users are cut into pages, so a step moves many pages as one, reading each
raw table once; how many is the choice between fewer scans and less to repeat
after a stop. Layout under the target folder, one partition per step:

    <table>/batch_number=N/quarantined=false/   rows added by step N
    <table>/batch_number=N/quarantined=true/    rows of step N failing key or reference checks
    inventory_sales/batch_number=N/...          (inventory_item_id, sold_at) filled by step N
    _progress/pipeline_name=P/seq=K/            progress log; the latest row is the state

N is the step's place in the progress log, which a reset does not turn back, so
no step replaces one of an earlier replay. A target belongs to one pipeline.

Step N overwrites only its own partitions and reads earlier data through
``batch_number < N``, so a step retried after a crash changes nothing. The
progress row is written after the step's data; a run resumes after the
last recorded page. Stock units are inserted once with sold_at cleared, and
sale times are filled once, by the first line in replay order that names the
unit; the final tables therefore do not depend on the page size.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import model
from ..functions.calendar import ntz_lit
from ..operators import extract
from ..operators.merge import first_per_key
from ..session import checkpointed
from ..sources import storage


class LoadProgress:
    """Progress of named pipelines, written after each page's data.

    Progress is an append-only log per pipeline (``_progress/pipeline_name=P/seq=K``);
    the row with the highest ``seq`` is the current state. Nothing is ever
    deleted: a reset appends a row of zeros.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.path = f"{target.rstrip('/')}/_progress"

    def _rows(self, name: str) -> DataFrame | None:
        part = f"{self.path}/pipeline_name={name}"
        if not storage.exists(self.spark, part):
            return None
        return self.spark.read.parquet(part)

    def _latest(self, name: str):
        rows = self._rows(name)
        if rows is None:
            return None
        latest = rows.orderBy(F.desc("seq")).limit(1).collect()
        return latest[0] if latest else None

    def get(self, name: str) -> dict:
        """Offset, page number and last page's signup range; zeros and NULLs for an unknown name."""
        r = self._latest(name)
        empty = {"last_user_offset": 0, "last_batch_number": 0, "last_batch_user_min_created_at": None,
                 "last_batch_user_max_created_at": None, "last_run_at": None}
        if r is None:
            return dict(empty, after=None)
        out = {k: r[k] for k in empty}
        out["after"] = None if r["last_key_id"] is None else (r["last_key_created_at"], r["last_key_id"])
        return out

    def initialize(self, name: str) -> None:
        """Start a pipeline's log; a target that another pipeline fills is refused."""
        if self._latest(name) is None:
            if storage.has_entries(self.spark, self.path):
                raise ValueError(f"another pipeline already loads into the target of {self.path}")
            self._write(name, 0, 0, 0, None, None, None)

    def next_entry(self, name: str) -> int:
        """The number that the next row of the pipeline's log will have."""
        return int(self._latest(name)["seq"]) + 1

    def update(self, name: str, last_user_offset: int, batch_number: int, batch_min, batch_max,
               now: dt.datetime | None = None, after: tuple | None = None) -> None:
        """Record absolute values for a page; an unknown pipeline name is left alone.

        ``after`` is the (created_at, id) of the page's last user, where the
        next page starts.
        """
        r = self._latest(name)
        if r is None:
            return
        self._write(name, r["seq"] + 1, last_user_offset, batch_number, batch_min, batch_max, now or dt.datetime.now(), after)

    def reset(self, name: str) -> None:
        """Back to the start; loaded data stays, so a replay would meet its own keys."""
        r = self._latest(name)
        if r is not None:
            self._write(name, r["seq"] + 1, 0, 0, None, None, None)

    def _write(self, name, seq, offset, batch, lo, hi, now, after=None) -> None:
        key_time, key_id = after if after is not None else (None, None)
        row = [(offset, batch, lo, hi, now, key_time, key_id)]
        df = self.spark.createDataFrame(
            row,
            "last_user_offset bigint, last_batch_number bigint, last_batch_user_min_created_at timestamp_ntz, "
            "last_batch_user_max_created_at timestamp_ntz, last_run_at timestamp_ntz, "
            "last_key_created_at timestamp_ntz, last_key_id bigint",
        )
        df.coalesce(1).write.mode("errorifexists").parquet(f"{self.path}/pipeline_name={name}/seq={seq}")


class OperationalLayer:
    """The target tables, each a folder partitioned by batch_number and by quarantined (true for rows
    that failed a key or reference check)."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.root = target.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _read(self, table: str, schema: str, before: int | None, quarantined: bool) -> DataFrame:
        p = self.path(table)
        if not storage.exists(self.spark, p):
            return self.spark.createDataFrame([], schema)
        # a page may leave a table without rows, and so without a file to take the schema from
        df = self.spark.read.schema(f"{schema}, batch_number int, quarantined boolean").parquet(p)
        if before is not None:
            df = df.filter(F.col("batch_number") < before)
        return df.filter(F.col("quarantined") == quarantined).drop("quarantined", "batch_number")

    def read(self, table: str, schema: str, before: int | None = None) -> DataFrame:
        """Accepted rows of a table, optionally only those of pages before ``before``."""
        return self._read(table, schema, before, False)

    def quarantine(self, table: str, schema: str) -> DataFrame:
        return self._read(table, schema, None, True)

    def write(self, table: str, df: DataFrame, batch: int) -> None:
        """Write page ``batch`` of a table in one job; a ``_bad`` column routes rows to quarantine."""
        if "_bad" not in df.columns:
            df = df.withColumn("_bad", F.lit(False))
        out = df.withColumn("quarantined", F.coalesce(F.col("_bad"), F.lit(False))).drop("_bad")
        out.write.mode("overwrite").partitionBy("quarantined").parquet(f"{self.path(table)}/batch_number={batch}")

    def inventory(self, before: int | None = None) -> DataFrame:
        """Stock units with sold_at filled from the earliest page that recorded a sale."""
        units = self.read("inventory_items", model.SCHEMAS["inventory_items"], before)
        sales = self.read("inventory_sales", "inventory_item_id bigint, sold_at timestamp_ntz", before)
        return units.drop("sold_at").join(sales, units["id"] == sales["inventory_item_id"], "left").select(*model.columns("inventory_items"))


def flag_keys(df: DataFrame, key: str, loaded: DataFrame) -> DataFrame:
    """Adds ``_bad``: a NULL key, a key already loaded, or a key held by several rows of the batch."""
    known = loaded.select(F.col(key).alias("_known")).withColumn("_seen", F.lit(True))
    repeated = (
        df.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("_rk")).count()
        .filter(F.col("count") > 1).select("_rk", F.lit(True).alias("_rep"))
    )
    joined = df.join(known, df[key] == known["_known"], "left").drop("_known")
    joined = joined.join(repeated, joined[key] == repeated["_rk"], "left").drop("_rk")
    bad = F.col(key).isNull() | F.col("_rep").isNotNull() | F.col("_seen").isNotNull()
    prior = F.col("_bad") if "_bad" in df.columns else F.lit(False)
    return joined.withColumn("_bad", prior | bad).drop("_rep", "_seen")


def flag_refs(df: DataFrame, checks: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Adds to ``_bad``: a non-NULL reference that is not among its parent's keys."""
    flagged = df if "_bad" in df.columns else df.withColumn("_bad", F.lit(False))
    for i, (col, parent, pcol) in enumerate(checks):
        keys = parent.select(F.col(pcol).alias(f"_p{i}")).distinct().withColumn(f"_h{i}", F.lit(True))
        flagged = flagged.join(keys, flagged[col] == keys[f"_p{i}"], "left").withColumn(
            "_bad", F.col("_bad") | (F.col(col).isNotNull() & F.col(f"_h{i}").isNull())
        ).drop(f"_p{i}", f"_h{i}")
    return flagged


def copy_reference_tables(layer: OperationalLayer, raw: dict[str, DataFrame]) -> None:
    """Copy centres and products once (page 0), quarantining bad keys and dangling centres."""
    if storage.exists(layer.spark, f"{layer.path('products')}/batch_number=0/_SUCCESS"):
        return
    sch = model.SCHEMAS
    centres = flag_keys(raw["distribution_centers"], "id", layer.spark.createDataFrame([], sch["distribution_centers"]))
    layer.write("distribution_centers", centres, 0)
    good_centres = layer.read("distribution_centers", sch["distribution_centers"])
    products = flag_keys(raw["products"], "id", layer.spark.createDataFrame([], sch["products"]))
    layer.write("products", flag_refs(products, [("distribution_center_id", good_centres, "id")]), 0)


def apply_page(layer: OperationalLayer, raw: dict[str, DataFrame], page: DataFrame, batch: int, clear_sold_at: bool = True,
               since=None) -> None:
    """Move one page of users and everything that depends on them into the operational layer.

    Each table is written once for the page; rows failing key or reference
    checks land in its quarantined partition. Users, orders and events do not
    depend on each other's writes, so they are submitted as concurrent Spark
    jobs next to the stock -> lines -> sale-times chain, which must run in order.
    """
    sch = model.SCHEMAS
    page_orders = extract.orders_for_users(raw["customer_orders"], page)

    def users() -> None:
        layer.write("site_users", flag_keys(page, "id", layer.read("site_users", sch["site_users"], batch)), batch)

    def orders() -> None:
        loaded = layer.read("customer_orders", sch["customer_orders"], batch)
        layer.write("customer_orders", flag_keys(page_orders, "order_id", loaded), batch)

    def events() -> None:
        page_events = extract.events_for_users(raw["web_events"], page)
        known_events = layer.read("web_events", sch["web_events"], batch).select(F.col("id").alias("_k"))
        fresh = page_events.join(known_events, page_events["id"] == known_events["_k"], "left_anti")
        # Stored copies of an event are identical: keep one and quarantine the others. Counting them is an
        # aggregate with a map-side step, so a much-repeated event never gathers in one task.
        cols = model.columns("web_events")
        per_id = fresh.groupBy("id").agg(F.first(F.struct(*cols)).alias("_row"), F.count(F.lit(1)).alias("_n"))
        copies = per_id.select(F.posexplode(F.array_repeat("_row", F.col("_n").cast("int"))).alias("_copy", "_row"))
        layer.write("web_events", copies.select("_row.*", (F.col("_copy") > 0).alias("_bad")), batch)

    def stock_lines_and_sales() -> None:
        write_stock_lines_and_sales(layer, raw, page, page_orders, batch, clear_sold_at, since)

    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = [pool.submit(f) for f in (stock_lines_and_sales, users, orders, events)]
        for f in futures:
            f.result()


def write_stock_lines_and_sales(layer: OperationalLayer, raw: dict[str, DataFrame], page: DataFrame, page_orders: DataFrame,
                                batch: int, clear_sold_at: bool = True, since=None) -> None:
    """The page's stock units (new ones only, sold_at cleared), its order lines, then first sale times.

    Stock by time is cumulative (created_at up to the page's latest signup),
    but everything up to ``since`` (the previous page's latest signup) was
    already taken, so only the window (since, cutoff] is read from the raw
    units, plus the units the page's lines name.
    """
    sch = model.SCHEMAS
    products = layer.read("products", sch["products"])
    centres = layer.read("distribution_centers", sch["distribution_centers"])
    lines = extract.items_for_orders(raw["order_items"], page_orders)
    cutoff = extract.latest_signup(page)
    inv = raw["inventory_items"]
    named = lines.select(F.col("inventory_item_id").alias("_unit")).filter(F.col("_unit").isNotNull())
    wanted = inv.join(named, inv["id"] == named["_unit"], "left_semi")
    if cutoff is not None:
        window = F.col("created_at") <= ntz_lit(cutoff)
        if since is not None:
            window = window & (F.col("created_at") > ntz_lit(since))
        wanted = wanted.unionByName(inv.filter(window))
    loaded_units = layer.read("inventory_items", sch["inventory_items"], batch).select(F.col("id").alias("_l"))
    units = wanted.distinct().join(loaded_units, F.col("id") == F.col("_l"), "left_anti")
    units = flag_refs(flag_keys(units, "id", layer.spark.createDataFrame([], sch["inventory_items"])),
                      [("product_id", products, "id"), ("product_distribution_center_id", centres, "id")])
    if clear_sold_at:
        units = units.withColumn("sold_at", F.lit(None).cast("timestamp_ntz"))
    layer.write("inventory_items", units.select(*model.columns("inventory_items"), "_bad"), batch)

    stock = layer.read("inventory_items", sch["inventory_items"], batch + 1)
    lines = flag_refs(flag_keys(lines, "id", layer.read("order_items", sch["order_items"], batch)), [
        ("user_id", raw["site_users"], "id"),
        ("product_id", products, "id"),
        ("inventory_item_id", stock, "id"),
    ])
    layer.write("order_items", lines.select(*model.columns("order_items"), "_bad"), batch)

    accepted = layer.read("order_items", sch["order_items"], batch + 1)
    page_order_ids = page_orders.select(F.col("order_id").alias("_po"), F.col("user_id").alias("_order_user"))
    page_lines = accepted.join(page_order_ids, F.col("order_id") == F.col("_po"))
    buyers = page.select(F.col("id").alias("_bu"), F.col("created_at").alias("_bc"))
    ordered = page_lines.join(buyers, F.col("_order_user") == F.col("_bu"), "left").filter("inventory_item_id IS NOT NULL")
    ordered = ordered.filter(accepted["created_at"].isNotNull())  # a line without a date leaves the unit to the next one
    ordered = ordered.select(
        "inventory_item_id", F.col("created_at").alias("sold_at"),
        F.col("_bc").isNull().alias("_o1"), F.col("_bc").alias("_o2"), F.col("_bu").alias("_o3"), F.col("created_at").alias("_o4"), F.col("id").alias("_o5"),
    )
    first = first_per_key(ordered, "inventory_item_id", ["_o1", "_o2", "_o3", "_o4", "_o5"]).select("inventory_item_id", "sold_at")
    filled = layer.read("inventory_sales", "inventory_item_id bigint, sold_at timestamp_ntz", batch).select(F.col("inventory_item_id").alias("_f"))
    new_sales = first.join(filled, first["inventory_item_id"] == filled["_f"], "left_anti").filter(F.col("sold_at").isNotNull())
    layer.write("inventory_sales", new_sales, batch)


# How many pages the replay moves at once unless told otherwise.
PAGES_AT_ONCE = 1000


def run_page(spark: SparkSession, raw: dict[str, DataFrame], target: str, pipeline: str, batch_size: int = 5000, pages: int = 1) -> bool:
    """One resumable step over the next ``pages`` pages. Returns False when no user is left (nothing changes)."""
    progress = LoadProgress(spark, target)
    progress.initialize(pipeline)
    state = progress.get(pipeline)
    layer = OperationalLayer(spark, target)
    copy_reference_tables(layer, raw)
    # the next page starts after the last user of the previous one, so users already moved are not sorted again
    users = checkpointed(extract.user_batch_after(raw["site_users"], state["after"], batch_size * pages))
    n = users.count()
    if n == 0:
        return False
    apply_page(layer, raw, users, progress.next_entry(pipeline), since=state["last_batch_user_max_created_at"])
    taken = -(-n // batch_size)
    last_first = [F.col("created_at").desc_nulls_first(), F.col("id").desc()]
    last_page = users.orderBy(*last_first).limit(n - (taken - 1) * batch_size)
    lo, hi = last_page.agg(F.min("created_at"), F.max("created_at")).first()
    last = users.orderBy(*last_first).select("created_at", "id").first()
    batch = int(state["last_batch_number"]) + taken
    progress.update(pipeline, int(state["last_user_offset"]) + n, batch, lo, hi, after=(last["created_at"], last["id"]))
    return True


def run_to_end(spark: SparkSession, raw: dict[str, DataFrame], target: str, pipeline: str, batch_size: int = 5000,
               pages_at_once: int = PAGES_AT_ONCE) -> DataFrame:
    """Run steps until no user is left; returns the pipeline's progress row."""
    while run_page(spark, raw, target, pipeline, batch_size, pages_at_once):
        pass
    state = LoadProgress(spark, target).get(pipeline)
    return spark.createDataFrame(
        [(pipeline, state["last_user_offset"], state["last_batch_number"], state["last_batch_user_min_created_at"], state["last_batch_user_max_created_at"])],
        "pipeline_name string, last_user_offset bigint, last_batch_number bigint, "
        "last_batch_user_min_created_at timestamp_ntz, last_batch_user_max_created_at timestamp_ntz",
    )


# Reference SQL (DuckDB): the progress row after replaying every page of 5,000 users.
INCREMENTAL_LOAD_SQL = """
WITH u AS (SELECT id, created_at, row_number() OVER (ORDER BY created_at ASC NULLS LAST, id) - 1 AS pos FROM site_users),
n AS (SELECT count(*) AS n FROM u),
last_page AS (SELECT * FROM u WHERE pos >= ((SELECT n FROM n) - 1) // 5000 * 5000)
SELECT 'operational_replay' AS pipeline_name, (SELECT n FROM n) AS last_user_offset,
       CAST(ceil((SELECT n FROM n) / 5000.0) AS BIGINT) AS last_batch_number,
       (SELECT min(created_at) FROM last_page) AS last_batch_user_min_created_at,
       (SELECT max(created_at) FROM last_page) AS last_batch_user_max_created_at
"""
