"""Nearest neighbours by cosine through a forest of sorted hash strings."""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, pi

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplake.llm.tables import map_pandas

TREES = 32
BITS = 32
MISSED = 0.05
BLOCK_NUMBERS = 1 << 22


def directions(size: int) -> np.ndarray:
    """The planes whose sides give the hash bits of vectors with ``size`` numbers; the same in every task."""
    return np.random.default_rng(size).standard_normal((size, TREES * BITS)).astype(np.float32)


def hash_strings(unit: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """One string of ``BITS`` bits for each tree and vector, as numbers whose highest bit comes first."""
    out = np.empty((TREES, len(unit)), dtype=np.uint64)
    for start in range(0, len(unit), 4096):
        bits = np.packbits(unit[start : start + 4096].astype(np.float32) @ planes > 0, axis=1)
        out[:, start : start + 4096] = bits.view(">u4").T
    return out


class Forest:
    """``TREES`` sorted arrays over the hash strings of one block of vectors.

    The vectors that share a prefix with a query lie side by side in each array.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.norms = np.sqrt((vectors * vectors).sum(axis=1))
        self.unit = vectors / self.norms[:, None]
        self.planes = directions(vectors.shape[1])
        strings = hash_strings(self.unit, self.planes)
        self.order = np.argsort(strings, axis=1)
        self.strings = np.take_along_axis(strings, self.order, axis=1)
        self.repeats = len(ids) - len(np.unique(ids))

    def ranges(self, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(first, end) in the sorted arrays, by query, prefix length and tree, of the strings that share the prefix."""
        free = np.arange(BITS, -1, -1, dtype=np.uint64)  # how many bits may differ, by prefix length
        low = strings[:, :, None] >> free << free
        high = low + (np.uint64(1) << free)
        first = np.stack([np.searchsorted(s, x) for s, x in zip(self.strings, low, strict=True)])
        end = np.stack([np.searchsorted(s, x) for s, x in zip(self.strings, high, strict=True)])
        return first.transpose(1, 2, 0), end.transpose(1, 2, 0)

    def search(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(query's id, ids, cosines) of each query's ``k`` nearest found, nearest first.

        A query descends to the longest prefix that any tree shares with it. From
        there all trees ascend together, a bit at a time, and what their ranges gain is
        compared. The ascent ends when a vector as near as the ``k``-th found would
        have escaped every tree with a chance of at most ``MISSED``; at the root
        everything has been compared.
        """
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        unit = vectors / norms[:, None]
        firsts, ends = self.ranges(hash_strings(unit, self.planes))
        wanted = k + self.repeats
        for q in range(len(ids)):
            unseen = self.ids != ids[q]
            first, end = firsts[q], ends[q]
            found, near = [], np.empty(0)
            depth = int(np.flatnonzero((end > first).any(axis=1))[-1])
            lows, highs = first[depth], first[depth]
            while True:
                new = [self.order[t, a:b] for t in range(TREES) for a, b in ((first[depth, t], lows[t]), (highs[t], end[depth, t])) if a < b]
                lows, highs = first[depth], end[depth]
                if new:
                    rows = np.concatenate(new)
                    rows = np.unique(rows[unseen[rows]])
                    unseen[rows] = False
                    found.append(rows)
                    near = np.concatenate([near, self.unit[rows] @ unit[q]])
                if depth == 0:
                    break
                if len(near) >= wanted:
                    worst = np.partition(near, len(near) - wanted)[len(near) - wanted]
                    agree = 1 - acos(min(1.0, max(-1.0, worst))) / pi
                    if (1 - agree**depth) ** TREES <= MISSED:
                        break
                depth -= 1
            rows = np.concatenate(found) if found else np.empty(0, dtype=np.int64)
            if len(near) > wanted:  # with room for rounding, so that equal vectors tie
                rows = rows[near >= np.partition(near, len(near) - wanted)[len(near) - wanted] - 1e-9]
            exact = (self.vectors[rows] * vectors[q]).sum(axis=1) / (self.norms[rows] * norms[q])
            best = np.lexsort((self.ids[rows], -exact))
            _, once = np.unique(self.ids[rows][best], return_index=True)
            best = best[np.sort(once)[:k]]
            yield ids[q], self.ids[rows][best], exact[best]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each of ``queries``, both (vec_id long, embedding), by cosine.

    Returns query_id, rank from 1, vec_id and score, the cosine in double
    precision; ties go to the smaller vec_id. A query's own id is no candidate. Where there
    are fewer than ``k`` candidates, all are returned.

    The vectors are dealt into blocks of bounded size. Each block builds its
    forest once and the queries stream through it, so memory does not grow with
    either table; the best of all blocks are merged at the end.

    Vectors that are NULL, empty or zero, or hold NULL or non-finite numbers, take no
    part, nor do rows without an id. Only vectors of equal length are compared. Rows that
    share an id count as one, as near as the nearest of them. Empty tables give no rows.
    """
    numbers = F.col("embedding").cast("array<double>")

    def sound(df: DataFrame) -> DataFrame:
        rows = df.select("vec_id", numbers.alias("embedding"), F.size("embedding").alias("size")).where("vec_id IS NOT NULL AND size > 0")
        bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return rows.where(~bad & F.exists("embedding", lambda x: x != 0))

    index, asked = sound(vectors), sound(queries)
    blocks = index.agg(F.ceil(F.sum("size") / BLOCK_NUMBERS)).first()[0] or 1
    index = index.withColumns({"block": F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(blocks)).cast("int"), "asks": F.lit(False)})
    asked = asked.withColumns({"block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1).cast("int"))), "asks": F.lit(True)})
    met = index.unionByName(asked).repartition("size", "block").sortWithinPartitions("size", "block", "asks")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, parts, forest = None, [], None
        for batch in batches:
            for place, rows in batch.groupby(["size", "block"], sort=False):
                if place != key:
                    key, parts, forest = place, [], None
                numbers = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
                numbers /= np.abs(numbers).max(axis=1, keepdims=True)
                ids, asks = rows["vec_id"].to_numpy(), rows["asks"].to_numpy(bool)
                if not asks.all():
                    parts.append((ids[~asks], numbers[~asks]))
                if asks.any() and parts:
                    if forest is None:
                        forest = Forest(*[np.concatenate(x) for x in zip(*parts, strict=True)])
                    for start in range(0, int(asks.sum()), 256):
                        some = np.flatnonzero(asks)[start : start + 256]
                        found = [pd.DataFrame({"query_id": q, "vec_id": near, "score": score}) for q, near, score in forest.search(ids[some], numbers[some], k)]
                        yield pd.concat(found)

    found = map_pandas(met, search, "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
