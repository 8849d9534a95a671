"""Near duplicates by SimHash: 64-bit fingerprints compared exactly, tile by tile."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.components import connected_components, local_roots
from shoplake.llm.tables import map_pandas, stored

SEED = 42
TILE_ROWS = 4096
QUARTERS = (0, 16, 32, 48)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of one text as a signed 64-bit number.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    bit is 1 when more than half of the shingles' XXH64 hashes have it. Fewer
    words than a shingle make one shingle; no words (or NULL) make 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint) of every row of ``docs``, the fingerprint as a long."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": [fingerprint(t, shingle_words) for t in batch["text"]]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_pandas(docs.select("doc_id", "text"), run, f"doc_id {kind}, fingerprint long")


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) per row: groups of documents whose fingerprints link up.

    Two fingerprints link when at most ``max_bits`` bits differ; component_id is
    the smallest doc_id reachable by links. Rows with equal fingerprints always
    share a component. Rows with a NULL doc_id are compared too but never name
    a component; a component of only such rows has a NULL id.
    """
    prints = stored(with_fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    components = connected_components(linked_fingerprints(distinct, max_bits))
    named = distinct.join(components, distinct["first_id"] == components["node"], "left")
    named = named.select("fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def linked_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between the first_ids of close fingerprints, enough of them to connect every group.

    A tile holds the fingerprints with the same population count in each
    16-bit quarter. Counts that differ by more than ``max_bits`` in total prove
    a larger distance, so a tile only meets itself and the few tiles within
    that reach; each pair of tiles meets once. Tiles over ``TILE_ROWS`` rows are
    split into blocks that are compared in separate groups. The table of tiles
    has at most 17^4 rows, which bounds its broadcast.
    """
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must be from 0 to 7")
    counts = [F.bit_count(F.shiftrightunsigned("fingerprint", q).bitwiseAND(F.lit(0xFFFF))) + max_bits for q in QUARTERS]
    tile = sum((c.cast("long") * 32**i for i, c in enumerate(counts)), F.lit(0).cast("long"))
    rows = distinct.where("first_id IS NOT NULL").select("fingerprint", "first_id", tile.alias("tile"))
    tiles = F.broadcast(rows.groupBy("tile").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("blocks")))

    reach = [d for d in product(range(-max_bits, max_bits + 1), repeat=4) if 0 < sum(map(abs, d)) <= max_bits and next(x for x in d if x) > 0]
    steps = F.array(*[F.lit(sum(x * 32**i for i, x in enumerate(d))).cast("long") for d in reach])
    own = rows.join(tiles, "tile").withColumn("block", F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int"))
    owners = own.select("tile", "block", F.lit(False).alias("guest"), "fingerprint", "first_id")
    inside = own.where("block > 0").select("tile", F.explode(F.sequence(F.lit(0), F.col("block") - 1)).alias("block"), F.lit(True), "fingerprint", "first_id")
    met = owners.union(inside)
    if reach:
        visits = rows.withColumn("tile", F.explode(F.transform(steps, lambda s: s + F.col("tile")))).join(tiles, "tile")
        met = met.union(visits.select("tile", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(True), "fingerprint", "first_id"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, prints, ids = None, np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            links = []
            place = batch["tile"].to_numpy() * 2**31 + batch["block"].to_numpy()
            guest, fp, doc = batch["guest"].to_numpy(), batch["fingerprint"].to_numpy().view(np.uint64), batch["first_id"].to_numpy()
            cuts = np.flatnonzero(np.diff(place)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(place)], strict=True):
                if place[start] != key:
                    key, prints, ids = place[start], np.empty(0, np.uint64), np.empty(0, np.int64)
                middle = start + int(np.count_nonzero(~guest[start:end]))
                if middle > start:
                    prints, ids = np.concatenate([prints, fp[start:middle]]), np.concatenate([ids, doc[start:middle]])
                    links.append(_links(prints, ids, fp[start:middle], doc[start:middle], max_bits))
                if end > middle and len(prints):
                    links.append(_links(prints, ids, fp[middle:end], doc[middle:end], max_bits))
            if links:
                yield pd.DataFrame(np.concatenate(links), columns=["a", "b"])

    # within a tile's block the owners come first; guests then stream past them
    return map_pandas(met.repartition("tile", "block").sortWithinPartitions("tile", "block", "guest"), compare, "a long, b long")


def _links(prints: np.ndarray, ids: np.ndarray, others: np.ndarray, other_ids: np.ndarray, max_bits: int) -> np.ndarray:
    """Links that connect what is close between the two sides: one per document at most, not all pairs."""
    found = []
    step = max(1, (1 << 20) // len(prints))
    for at in range(0, len(others), step):
        close = np.bitwise_count(others[at : at + step, None] ^ prints[None, :]) <= max_bits
        i, j = np.nonzero(close)
        differ = other_ids[i + at] != ids[j]
        i, j = i[differ] + at, j[differ]
        if len(i):
            nodes, back = np.unique(np.concatenate([other_ids[i], ids[j]]), return_inverse=True)
            root = local_roots(len(nodes), back[: len(i)], back[len(i) :])
            moved = np.flatnonzero(root != np.arange(len(nodes)))
            found.append(np.column_stack([nodes[moved], nodes[root[moved]]]))
    return np.concatenate(found) if found else np.empty((0, 2), np.int64)


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest doc_id.

    All columns pass through. Of rows that repeat a doc_id one stays. Rows
    without a doc_id cannot be told apart and pass unchanged.
    """
    groups = simhash_groups(docs.where("doc_id IS NOT NULL"), shingle_words, max_bits)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    named = docs.where("doc_id IS NOT NULL").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.union(docs.where("doc_id IS NULL"))
