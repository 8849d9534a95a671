"""Benchmark decontamination: find windows of benchmark items inside training documents."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.tables import small_side, stored

BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHINGLE = 3


def words(text: Column) -> Column:
    """Words of a text: A-Z lower-cased, then runs of letters, digits and anything beyond ASCII. NULL has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, BETWEEN), "")  # many times faster than extracting each word


def _shingles(size: int) -> Column:
    """Hashes of the ``size`` words from each position of the column ``words`` on."""
    return F.transform("words", lambda w, i: F.xxhash64(w, *[F.get("words", i + k) for k in range(1, size)]))


def benchmark_windows(items: DataFrame, window: int) -> DataFrame:
    """Distinct windows (gram, items): every run of ``window`` words of an item, or the whole of a shorter one."""
    parts = items.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(window))
    at = F.explode(F.sequence(F.lit(1), F.size("words") - size + 1))
    parts = parts.withColumn("size", size).withColumn("at", at)
    return parts.groupBy(F.slice("words", F.col("at"), F.col("size")).alias("gram")).agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_hit (words inside a benchmark window) and items (sorted ids of the items found).

    A prefix-filtered containment join. A document that holds a window holds
    all its short shingles, so it is enough to look for the one that is rarest
    in the corpus: documents are searched once for any benchmark shingle, the
    matches give each shingle's frequency, and windows with an absent shingle
    drop out. A match of the rarest shingle fixes where the window must start;
    starts outside the document fall to the length bound, and the others are
    compared word by word.

    Rows with a NULL doc_id or text have no hits. Rows sharing a doc_id are each
    compared with the candidates of all of them, which changes nothing since
    every candidate is verified. Items without words match nothing; items
    without an id mark words but are not listed.
    """
    windows = stored(benchmark_windows(items, window).withColumn("window_id", F.monotonically_increasing_id()), "benchmark-windows")
    inner = F.least(F.size("gram"), F.lit(SHINGLE))
    parts = windows.select("window_id", "gram", inner.alias("size"), F.explode(F.sequence(F.lit(0), F.size("gram") - inner)).alias("offset"))
    parts = stored(parts.select("window_id", "size", "offset", F.xxhash64(F.slice("gram", F.col("offset") + 1, F.col("size"))).alias("shingle")), "benchmark-shingles")
    wanted = parts.select("shingle").distinct()
    n_wanted = wanted.count()
    sizes = [r[0] for r in parts.select("size").distinct().collect()]  # at most SHINGLE values

    split = docs.where("doc_id IS NOT NULL").select("doc_id", words(F.col("text")).alias("words"))
    found = None
    for size in sizes:
        seen = split.select("doc_id", F.posexplode(_shingles(size)).alias("pos", "shingle")).join(small_side(wanted, n_wanted), "shingle")
        found = seen if found is None else found.union(seen)
    if found is None:
        return docs.select("doc_id", F.size(words(F.col("text"))).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))
    found = stored(found, "benchmark-matches")

    counts = parts.join(found.groupBy("shingle").count(), "shingle", "left")
    rarest = counts.groupBy("window_id").agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "shingle", "offset")).alias("rare"))
    prefix = rarest.where("rare.n > 0").select("window_id", "rare.shingle", "rare.offset").join(windows, "window_id")
    near = found.join(small_side(prefix, windows.count()), "shingle").select("doc_id", (F.col("pos") - F.col("offset")).alias("start"), "gram", "items").where("start >= 0")
    near = near.groupBy("doc_id").agg(F.collect_set(F.struct("start", "gram", "items")).alias("near"))

    joined = docs.select("doc_id", "text").join(near, "doc_id", "left").select("doc_id", words(F.col("text")).alias("words"), F.coalesce("near", F.array()).alias("near"))
    held = F.filter("near", lambda c: F.slice("words", c["start"] + 1, F.size(c["gram"])) == c["gram"])
    joined = joined.select("doc_id", F.size("words").cast("long").alias("n_words"), held.alias("held"))
    hit = F.array_distinct(F.flatten(F.transform("held", lambda c: F.sequence(c["start"], c["start"] + F.size(c["gram"]) - 1))))
    return joined.select("doc_id", "n_words", F.size(hit).cast("long").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten("held.items"))).alias("items"))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window; all columns pass through, as do rows without a doc_id."""
    dirty = benchmark_hits(docs, items, window).where("n_hit > 0").select("doc_id").distinct()
    return docs.join(dirty, "doc_id", "left_anti").select(docs.columns)
