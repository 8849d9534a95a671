"""Draw documents that resemble a target collection, by importance resampling over hashed word runs."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from math import floor, log
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shoplake.llm.tables import map_pandas, stored
from shoplake.operators.ranking import with_position

PART = 1 << 20
#: A-Z as a-z; whatever is neither a letter, a digit nor beyond ASCII as a blank.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


class GramTable:
    """The distinct byte strings of a batch in an open-addressed table, with the slot of every occurrence.

    A string's XXH64 tells where its search begins. A slot belongs to the first
    occurrence that finds it free; later ones stop there when hash and bytes are the
    same and go on to the next slot otherwise. All occurrences advance together,
    one slot a pass. Slots hold each string's bucket and how often it occurred.
    """

    def __init__(self, grams: list[bytes], buckets: int):
        n = len(grams)
        keys = np.fromiter(map(xxh64_intdigest, grams), np.uint64, n)
        strings = np.empty(n, dtype=object)
        strings[:] = grams
        last = (1 << (2 * n).bit_length()) - 1
        owner = np.full(last + 1, -1)
        self.slot = (keys & np.uint64(last)).astype(np.int64)
        seeking = np.arange(n)
        while len(seeking):
            at = self.slot[seeking]
            free = owner[at] < 0
            owner[at[free][::-1]] = seeking[free][::-1]
            held = owner[at]
            same = keys[held] == keys[seeking]
            same[same] = strings[held[same]] == strings[seeking[same]]
            seeking = seeking[~same]
            self.slot[seeking] = (self.slot[seeking] + 1) & last
        self.count = np.bincount(self.slot, minlength=last + 1)
        self.bucket = np.zeros(last + 1, dtype=np.int64)
        used = np.flatnonzero(owner >= 0)
        self.bucket[used] = [crc32(s) % buckets for s in strings[owner[used]]]


def gram_tables(texts: list[str | None], longest: int, buckets: int) -> Iterator[tuple[GramTable, np.ndarray, np.ndarray]]:
    """For runs of texts of about ``PART`` bytes: their table, and each text's number of grams and of words.

    A gram is a run of up to ``longest`` words, joined by a blank. A longer text makes a run of its own.
    """
    grams, n_grams, n_words, size = [], [], [], 0
    for i, text in enumerate(texts):
        found = words(text)
        before = len(grams)
        grams += found
        for k in range(2, longest + 1):
            grams += [b" ".join(found[j : j + k]) for j in range(len(found) - k + 1)]
        n_grams.append(len(grams) - before)
        n_words.append(len(found))
        size += len(text or "") + 1
        if size >= PART or i == len(texts) - 1:
            yield GramTable(grams, buckets), np.array(n_grams), np.array(n_words)
            grams, n_grams, n_words, size = [], [], [], 0


def bucket_counts(docs: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many grams of all texts fall into each bucket; every task sends one row for each bucket it met."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for table, _, _ in gram_tables(batch["text"].tolist(), longest, buckets):
                np.add.at(total, table.bucket, table.count)
        met = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": met, "n": total[met]})

    found = map_pandas(docs.select("text"), count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(buckets, dtype=np.int64)
    total[found["bucket"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return total


def chance(doc_id: object, seed: int) -> int:
    """A thousand times a Gumbel variate that depends on the document's id only, rounded down."""
    h = int(sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return floor(-1000 * log(-log((h + 0.5) / 4294967296)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Every document of ``docs`` (doc_id, text) with its weight towards the texts of ``target``, and its rank if drawn.

    A bucket's gain is a thousand times the log of how much likelier the target
    is to use it than the documents are, with one added to every count. A
    document's weight is the sum of gains over its runs of up to ``longest``
    words. Adding independent Gumbel noise and taking the highest scores draws
    without replacement with chances in proportion to the exponentiated weights.
    ``percent`` of the documents with at least ``least_words`` words are drawn.

    Returns doc_id, n_features, weight, score, rank; the rank counts from 1 and is
    NULL for documents not drawn. NULL texts have no words and weigh 0; rows
    without a doc_id share one noise value and come last among equal scores;
    repeated rows are drawn one by one. Both texts are read whole. What
    reaches the driver is one number for each bucket.
    """
    s, t = bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets)
    all_s, all_t = int(s.sum()), int(t.sum())
    gains = np.array([floor(1000 * log((b + 1) * (all_s + buckets) / ((a + 1) * (all_t + buckets)))) for a, b in zip(s.tolist(), t.tolist(), strict=True)])

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            weights, features, lengths = [], [], []
            for table, n_grams, n_words in gram_tables(batch["text"].tolist(), longest, buckets):
                total = np.concatenate([[0], np.cumsum(gains[table.bucket][table.slot])])
                ends = np.cumsum(n_grams)
                weights.append(total[ends] - total[ends - n_grams])
                features.append(n_grams)
                lengths.append(n_words)
            if weights:
                weight = np.concatenate(weights)
                noise = [chance(i, seed) for i in batch["id"]]
                yield pd.DataFrame({"doc_id": batch["doc_id"], "n_features": np.concatenate(features), "weight": weight, "score": weight + noise, "n_words": np.concatenate(lengths)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), "text")
    scored = stored(map_pandas(rows, weigh, f"doc_id {kind}, n_features long, weight long, score long, n_words long"), "resampling")
    enough = F.col("n_words") >= least_words
    drawn = scored.where(enough).count() * percent // 100
    placed = with_position(scored, [F.desc(enough), F.desc("score"), F.asc_nulls_last("doc_id")], "place")
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank"))
