"""Long passages that documents share, found by sorting a sparse set of their suffixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplake.llm.hashing import letters, powers, word_hashes
from shoplake.llm.tables import map_pandas, stored

STEP = 4
REACH = 1 << STEP
TEXTS = 500
DOCUMENT = ["doc_id", "text_hash"]
_WORDS = letters(b" \t\n\r\x0b\x0c")


def _words(texts) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes(texts, table=_WORDS, kind=np.uint64)


def run_hashes(words: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each position in ``at`` on."""
    up, down = powers(len(words) + 1, np.uint64)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[: len(words)], dtype=np.uint64)])
    return (total[at + length] - total[at]) * down[at]


def suffixes(texts, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(texts, positions, heads, surroundings) of the retained suffixes.

    ``heads`` hash a suffix's first ``block`` words, which it must have, and
    ``surroundings`` the head with ``REACH`` more words on either side; where the text
    does not have these, a value of their own. A word pair whose hash is the lowest in some run of ``REACH`` pairs starts a
    suffix, so equal passages retain the same ones and none of ``REACH`` + 1
    words goes without.
    """
    words, owner = _words(texts)
    n = len(words)
    if n < max(block, 2):
        return (np.empty(0, np.int64),) * 4
    pair = words[:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + words[1:]
    pair ^= pair >> np.uint64(29)
    low = pair
    for k in range(STEP):  # the lowest of 2, 4, ... pairs from each position on
        low = np.minimum(low, np.append(low[1 << k :], np.full(min(1 << k, len(low)), low[-1:])))
    high = low
    for k in range(STEP):  # over all runs that hold the position
        high = np.maximum(high, np.append(np.full(min(1 << k, len(high)), high[:1]), high[: -(1 << k)]))
    end = np.searchsorted(owner, owner, side="right")
    at = np.flatnonzero((high == pair) & (np.arange(n - 1) + block <= end[:-1]))
    first = np.searchsorted(owner, owner[at])
    whole = (at - REACH >= first) & (at + block + REACH <= end[at])
    around = np.random.default_rng().integers(-(2**63), 2**63 - 1, len(at))
    around[whole] = run_hashes(words, at[whole] - REACH, block + 2 * REACH).view(np.int64)
    return owner[at], at - first, run_hashes(words, at, block).view(np.int64), around


def windows(texts, owner: np.ndarray, matched: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(texts, positions, hashes, further hashes) of the runs of ``length`` words that reach over a matched suffix's head from its left.

    ``matched`` holds the suffixes' positions, and ``owner`` the numbers of their texts.
    """
    words, holder = _words(texts)
    first, end = (np.searchsorted(holder, np.arange(len(texts)), side=side) for side in ("left", "right"))
    at = (first[owner] + matched)[:, None] - np.arange(REACH + 1)
    at = np.unique(at[(at >= first[owner, None]) & (at + length <= end[owner, None])])
    other = (words ^ (words >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    text = holder[at]
    return text, at - first[text], run_hashes(words, at, length).view(np.int64), (run_hashes(other, at, length) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def shared_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Rows (doc_id, start, n_words, other_id, other_start): passages of ``min_words`` words or more that other documents hold too.

    A passage is as long as it can be: every run of ``min_words`` words in it
    occurs in another document, and no run that begins just before or after it does. Its first run
    stands in ``other_id`` at ``other_start``. Words are separated by white space
    and compared without regard to the case of A-Z; positions count words from 0.

    Suffixes are retained at content-selected positions only. In the order of
    their first words, those with an equal neighbour from another document
    match. Each match is extended by the words to its left and right. Where another
    document has all the same words around it, that settles every run of
    ``min_words`` words over the match. Elsewhere each such run is compared, and
    of documents with the same surroundings two do that for all. Runs that follow
    each other make up a passage. Equal suffixes and runs meet in aggregates, so it
    does not matter how many documents hold them.

    NULL texts and rows without a doc_id share nothing. Rows with one doc_id do not
    share with each other, and repeated rows give their passages once.
    """
    block = min_words - REACH
    if block < 2:
        raise ValueError(f"min_words must be at least {REACH + 2}")
    docs = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", F.hash("text").alias("text_hash"), "text")

    def retain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                part = batch.iloc[at : at + TEXTS]
                text, pos, head, around = suffixes(part["text"].tolist(), block)
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy()[text], "text_hash": part["text_hash"].to_numpy()[text], "pos": pos, "head": head, "around": around})

    place = F.struct("doc_id", "pos", "text_hash")
    found = stored(map_pandas(docs, retain, "doc_id long, text_hash int, pos int, head long, around long"), "suffixes")
    alike = stored(found.groupBy("head", "around").agg(F.min(place).alias("first"), F.max(place).alias("last")), "suffixes")
    shared = alike.groupBy("head").agg(F.min("first.doc_id").alias("a"), F.max("last.doc_id").alias("b"), F.count("*").alias("kinds")).where("a != b")
    matches = stored(found.join(stored(alike.join(shared.select("head", "kinds"), "head"), "suffixes"), ["head", "around"]), "suffixes")
    settled = F.col("first.doc_id") != F.col("last.doc_id")
    asks = (F.col("kinds") > 1) & ((place == F.col("first")) | (place == F.col("last")))
    matched = matches.where(asks).groupBy(*DOCUMENT).agg(F.collect_set("pos").alias("matched"))

    def take_in(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), TEXTS):
                part = batch.iloc[start : start + TEXTS]
                owner = np.repeat(np.arange(len(part)), part["matched"].map(len))
                text, at, run, more = windows(part["text"].tolist(), owner, np.concatenate(part["matched"].tolist()), min_words)
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy()[text], "text_hash": part["text_hash"].to_numpy()[text], "pos": at, "run": run, "more": more})

    runs = stored(map_pandas(docs.join(matched.hint("merge"), DOCUMENT), take_in, "doc_id long, text_hash int, pos int, run long, more int"), "suffixes")
    held = runs.groupBy("run", "more").agg(F.min(F.struct("doc_id", "pos")).alias("first"), F.max(F.struct("doc_id", "pos")).alias("last")).where("first.doc_id != last.doc_id")

    def other(back: int) -> Column:
        holder = F.when(F.col("first.doc_id") != F.col("doc_id"), F.col("first")).otherwise(F.col("last"))
        return F.struct(holder["doc_id"].alias("doc_id"), (holder["pos"] - back).alias("pos")).alias("other")

    # runs that another document holds begin anywhere from ``start`` to ``until``
    single = runs.join(stored(held, "suffixes"), ["run", "more"]).select(*DOCUMENT, F.col("pos").alias("start"), F.col("pos").alias("until"), other(0))
    hits = matches.where(settled).select(*DOCUMENT, (F.col("pos") - REACH).alias("start"), F.col("pos").alias("until"), other(REACH)).union(single)
    along = Window.partitionBy(*DOCUMENT).orderBy("start", "until")
    apart = F.col("start") > F.max("until").over(along.rowsBetween(Window.unboundedPreceding, -1)) + 1
    hits = hits.withColumn("apart", F.when(apart, 1).otherwise(0)).withColumn("passage", F.sum("apart").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    passages = hits.groupBy(*DOCUMENT, "passage").agg(F.min("start").alias("start"), (F.max("until") - F.min("start") + min_words).alias("n_words"), F.min_by("other", "start").alias("other"))
    return passages.select("doc_id", "start", "n_words", F.col("other.doc_id").alias("other_id"), F.col("other.pos").alias("other_start")).distinct()
