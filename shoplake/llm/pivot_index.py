"""Near-duplicate vectors by a pivot-permutation index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.components import connected_components, local_roots
from shoplake.llm.tables import map_pandas, small_side, stored

NEAREST = 10
SHARED = 2
LIST_ROWS = 2048
MOST_PIVOTS = 4096
APART = 0.9


def spread_out(unit: np.ndarray) -> np.ndarray:
    """The unit vectors without those whose cosine with an earlier one that stays is over ``APART``."""
    kept, n = np.empty_like(unit), 0
    for vector in unit:
        if not n or (kept[:n] @ vector).max() <= APART:
            kept[n] = vector
            n += 1
    return kept[:n]


def nearest_pivots(unit: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The numbers of each vector's ``NEAREST`` closest pivots, nearest first."""
    near = unit @ pivots.T
    k = min(NEAREST, near.shape[1])
    top = np.argpartition(-near, k - 1, axis=1)[:, :k]
    return np.take_along_axis(top, np.argsort(-np.take_along_axis(near, top, axis=1), axis=1, kind="stable"), axis=1)


def linked_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """``vectors`` (vec_id long, embedding, label) to (vec_id, n_links, component_id), one row per vector.

    Vectors link when their labels are equal and their cosine is at least
    ``cosine``. n_links counts the other vectors linked directly; component_id is
    the smallest vec_id reachable by links.

    Equal vectors are joined first and stand for one. A vector is described by
    its nearest pivots, the vectors whose hashed ids come first; their number
    grows with the square root of the data up to ``MOST_PIVOTS``. Of pivots close
    to each other one stays; otherwise a large group of near vectors would hold so
    many that its members' nearest ones differ. Close vectors share pivots, so each is entered in the lists of just enough of its pivots
    that two which share ``SHARED`` of them must meet. Where they meet first,
    the shared pivots are counted and the cosine verified in double precision.
    A few close pairs can share fewer pivots and be missed. Lists over
    ``LIST_ROWS`` rows are compared block by block in separate groups.

    Vectors that are NULL, zero, or hold NULL or non-finite numbers, and rows
    without an id or a label, link with nothing.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0").where(~bad & F.exists("embedding", lambda x: x != 0))
    same = [F.col("label"), F.xxhash64("embedding").alias("h1"), F.xxhash64(F.reverse("embedding"), F.size("embedding")).alias("h2")]
    distinct = sound.groupBy(*same).agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.min("embedding").alias("embedding"))
    distinct = stored(distinct, "vectors")
    n = distinct.count()
    links = _links(distinct, n, cosine) if n else None

    members = vectors.select("vec_id", *same)
    if links is None:
        return members.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    counts = links.where("b IS NULL").groupBy(F.col("a").alias("first_id")).agg(F.sum("n").alias("n"))
    groups = connected_components(links.where("b IS NOT NULL").select("a", "b")).withColumnRenamed("node", "first_id")
    found = distinct.drop("embedding").join(counts, "first_id", "left").join(groups, "first_id", "left")
    found = stored(found.select("label", "h1", "h2", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first_id").alias("component_id")), "vectors")
    joined = members.join(found, ["label", "h1", "h2"], "left")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def _links(distinct: DataFrame, n: int, cosine: float) -> DataFrame:
    """Rows (a, b, n): with b, links enough to connect every group; without, how many vectors link with a."""
    wanted = int(min(MOST_PIVOTS, max(NEAREST, 2 * n**0.5)))
    drawn = distinct.orderBy(F.xxhash64("first_id"), "first_id").limit(wanted).select("embedding").toArrow().to_pandas()["embedding"]
    pivots: dict[int, np.ndarray] = {}
    for size in {len(x) for x in drawn}:
        own = np.array([x for x in drawn if len(x) == size], dtype=np.float64)
        pivots[size] = spread_out(own / np.linalg.norm(own, axis=1, keepdims=True))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["embedding"].map(len)):
                vectors = np.stack(part["embedding"].to_numpy()).astype(np.float64)
                unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                near = nearest_pivots(unit, pivots[size]) if size in pivots else np.zeros((len(part), 1), dtype=np.int64)
                near = np.sort(near, axis=1)
                lists = max(1, near.shape[1] - SHARED + 1)
                yield pd.DataFrame({
                    "label": np.repeat(part["label"].to_numpy(), lists),
                    "size": size,
                    "pivot": near[:, :lists].ravel(),
                    "first_id": np.repeat(part["first_id"].to_numpy(), lists),
                    "copies": np.repeat(part["copies"].to_numpy(), lists),
                    "near": [x for row in near.astype("<i4") for x in [row.tobytes()] * lists],
                    "unit": [x for row in unit for x in [row.tobytes()] * lists],
                })

    label = distinct.schema["label"].dataType.simpleString()
    entries = map_pandas(distinct.select("label", "first_id", "copies", "embedding"), describe, f"label {label}, size int, pivot int, first_id long, copies long, near binary, unit binary")
    entries = stored(entries, "vectors")
    place = ["label", "size", "pivot"]
    long = stored(entries.groupBy(*place).agg(F.ceil(F.count("*") / LIST_ROWS).cast("int").alias("blocks")).where("blocks > 1"), "vectors")
    entries = entries.join(small_side(long, long.count()), place, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    entries = entries.withColumn("block", F.pmod(F.xxhash64("first_id"), F.col("blocks")).cast("int"))
    # a row owns its place in its block and visits the blocks before it
    met = entries.withColumn("at", F.explode(F.sequence(F.lit(0), F.col("block")))).withColumn("guest", F.col("at") < F.col("block"))
    met = met.select(F.xxhash64(*place).alias("list"), "pivot", "at", "guest", "first_id", "copies", "near", "unit")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, own = None, None
        for batch in batches:
            found = []
            for place, rows in batch.groupby(["list", "at"], sort=False):
                near = np.stack([np.frombuffer(x, dtype="<i4") for x in rows["near"]])
                rest = (near, np.stack([np.frombuffer(x) for x in rows["unit"]]), rows["first_id"].to_numpy(), rows["copies"].to_numpy())
                owner = ~rows["guest"].to_numpy()
                mine = [x[owner] for x in rest]
                own = [np.concatenate(x) for x in zip(own, mine, strict=True)] if place == key else mine
                key, fresh = place, len(own[0]) - len(mine[0])
                for start in range(0, len(near), 512):
                    others = [x[start : start + 512] for x in rest]
                    # among owners each pair counts once: with those before it
                    rank = np.where(owner, fresh + np.cumsum(owner) - 1, len(own[0]))[start : start + 512]
                    found += _compare(own, others, rank, rows["pivot"].iloc[0], cosine)
            if found:
                yield pd.concat(found)

    return stored(map_pandas(met.repartition("list", "at").sortWithinPartitions("list", "at", "guest"), compare, "a long, b long, n long"), "vectors")


def _compare(own: list[np.ndarray], others: list[np.ndarray], rank: np.ndarray, pivot: int, cosine: float) -> list[pd.DataFrame]:
    """Links between a list's owners and others: retrieved by shared pivots, then verified."""
    if not len(own[0]):
        return []
    used, number = np.unique(np.concatenate([own[0].ravel(), others[0].ravel()]), return_inverse=True)
    held = np.zeros((len(own[0]) + len(others[0]), len(used)), dtype=np.float32)
    held[np.repeat(np.arange(len(held)), own[0].shape[1]), number] = 1
    mine, theirs = held[: len(own[0])], held[len(own[0]) :]
    before = int(np.searchsorted(used, pivot))
    first = theirs[:, :before] @ mine[:, :before].T == 0  # they meet in no earlier list
    close = first & (theirs @ mine.T >= min(SHARED, own[0].shape[1])) & (np.arange(len(mine))[None, :] < rank[:, None])
    if not close.any():
        return []
    i, j = np.nonzero(close & (others[1] @ own[1].T >= cosine))
    if not len(i):
        return []
    a, b = others[2][i], own[2][j]
    nodes, back = np.unique(np.concatenate([a, b]), return_inverse=True)
    links = np.bincount(back, weights=np.concatenate([own[3][j], others[3][i]])).astype(np.int64)
    root = local_roots(len(nodes), back[: len(a)], back[len(a) :])
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    linked = pd.DataFrame({"a": nodes[moved], "b": pd.array(nodes[root[moved]], dtype="Int64"), "n": 0})
    return [linked, pd.DataFrame({"a": nodes, "b": pd.array([pd.NA] * len(nodes), dtype="Int64"), "n": links})]
