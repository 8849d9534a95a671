"""Split a table into shards of near-equal size by sampled splitters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplake.llm.tables import map_pandas, stored

RANGES_PER_SHARD = 32
SAMPLES_PER_RANGE = 16


def weighted_sample(rows: DataFrame, most: int) -> pd.DataFrame:
    """At most ``most`` rows (key, tie, weight) drawn with a chance that rises with ``weight``.

    Each row's priority is its weight over a uniform number hashed from the row,
    so a repeated run draws the same rows. The highest priorities are taken, and
    every drawn row stands for the lowest of them or its own weight, whichever
    is more, which makes sums over the sample unbiased and, when all rows fit,
    exact.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64("tie", "key"), 11) + 1) / F.lit(float(2**53))
    drawn = rows.select("key", "tie", "weight", (F.col("weight") / uniform).alias("priority"))
    drawn = drawn.orderBy(F.desc("priority"), "key", "tie").limit(most + 1).toArrow().to_pandas()
    if len(drawn) > most:
        floor = drawn["priority"].iloc[-1]
        drawn = drawn.iloc[:-1].assign(weight=lambda d: np.maximum(d["weight"], floor))
    return drawn.sort_values(["key", "tie"])


def splitters(sample: pd.DataFrame, ranges: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """(keys, ties) where each range but the first begins, at the quantiles of the sampled weight, and the heavy keys.

    A key that reaches over half a shard is heavy and cut at its ties; any other
    key is left in one piece, in the range that begins with it.
    """
    keys, ties = sample["key"].to_numpy(np.int64), sample["tie"].to_numpy(np.int64)
    if not len(keys):
        return keys, ties, []
    total = np.cumsum(sample["weight"].to_numpy())
    at = np.searchsorted(total, total[-1] * np.arange(1, ranges) / ranges).clip(max=len(keys) - 1)
    reached, times = np.unique(keys[at], return_counts=True)
    heavy = reached[times > RANGES_PER_SHARD // 2]
    at = np.unique(at)
    keys, ties = keys[at], ties[at]
    return keys, np.where(np.isin(keys, heavy), ties, np.iinfo(np.int64).min), heavy.tolist()


def assign_shards(rows: DataFrame, shards: int) -> DataFrame:
    """``rows`` (key long, tie long, size long, ...) with ``shard`` from 0 on and ``slot``, gapless from 0 in each shard.

    A size-weighted sample of keys gives the quantiles that bound many small
    ranges; the records are partitioned by them, and a range that turns out more
    than twice its due, in bytes or in rows, is subdivided by hash. The exact
    sizes of the ranges then place every record on one line of bytes, which the
    shards share equally. Equal keys stay in one shard, unless by the sample they
    reach over half a shard: such keys are spread. A shard differs from the mean
    by less than half of the key or record at either end, and a range. The sample
    and the table of ranges have a size that depends on ``shards`` only.

    Rows with a NULL key or tie count as 0 there; sizes must not be NULL.
    """
    ranges = shards * RANGES_PER_SHARD
    rows = rows.withColumns({"key": F.coalesce("key", F.lit(0)), "tie": F.coalesce("tie", F.lit(0))})
    n, total = rows.agg(F.count("*"), F.sum("size")).first()
    if not n:
        return rows.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    # half of the weight is a row's bytes and half the row itself, so ranges are bounded in both
    sample = weighted_sample(rows.withColumn("weight", F.col("size") + F.lit(total / n)), ranges * SAMPLES_PER_RANGE)
    keys, ties, heavy = splitters(sample, ranges)
    bounds = np.rec.fromarrays([keys, ties], names="key,tie")
    schema = ", ".join(f"`{c.name}` {c.dataType.simpleString()}" for c in rows.schema)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            key, tie = batch["key"].to_numpy(), batch["tie"].to_numpy()
            low, high = np.searchsorted(bounds.key, key, "left"), np.searchsorted(bounds.key, key, "right")
            found = high.copy()
            for i in np.flatnonzero(high > low):
                found[i] = low[i] + np.searchsorted(bounds.tie[low[i] : high[i]], tie[i], "right")
            yield batch.assign(range=found.astype(np.int32))

    placed = stored(map_pandas(rows, place, f"{schema}, range int"), "shard-ranges")
    sums = placed.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    over = F.greatest(F.col("bytes") / F.lit(2 * total / ranges), F.col("rows") / F.lit(2 * n / ranges))
    split = F.broadcast(sums.select("range", F.greatest(F.ceil(over), F.lit(1)).cast("int").alias("parts")))
    mark = F.xxhash64("key", F.when(F.col("key").isin(heavy), F.col("tie")))
    placed = placed.join(split, "range").withColumn("part", F.pmod(mark, F.col("parts")).cast("int")).drop("parts")

    exact = placed.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    line = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)  # over the bounded table of ranges
    starts = exact.select("range", "part", F.coalesce(F.sum("bytes").over(line), F.lit(0)).alias("from_byte"), F.coalesce(F.sum("rows").over(line), F.lit(0)).alias("from_row"))
    inside = Window.partitionBy("range", "part").orderBy("key", "tie")
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    same = Window.partitionBy("range", "part", "key")
    numbered = placed.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0))).withColumn("number", F.row_number().over(inside))
    numbered = numbered.withColumn("middle", F.min("before").over(same) + F.sum("size").over(same) / 2)
    numbered = numbered.join(F.broadcast(starts), ["range", "part"])
    shard = F.least(F.floor((F.col("from_byte") + F.col("middle")) * F.lit(shards / total)), F.lit(shards - 1)).cast("int")
    numbered = stored(numbered.withColumns({"shard": shard, "number": F.col("from_row") + F.col("number")}), "shard-ranges")
    first = F.broadcast(numbered.groupBy("shard").agg(F.min("number").alias("first")))
    slots = numbered.join(first, "shard").withColumn("slot", F.col("number") - F.col("first"))
    return slots.select(*rows.columns, "shard", "slot")
