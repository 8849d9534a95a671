"""Log-probabilities of texts under a context-tree weighting model of their bytes."""

from __future__ import annotations

from collections.abc import Iterator
from math import log, log10, pi

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.hashing import letters, word_hashes
from shoplake.llm.tables import map_pandas, stored

DEPTH = 5
MOST_COMMON_GRAMS = 1_000_000
MOST_COMMON_WORDS = 200_000
GATHERED = 500_000
PART = 1 << 21
WHITE = b" \t\n\r\x0b\x0c"
GRAM, WORD = 0, 1


def byte_grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(grams, docs): every byte with the ``DEPTH`` bytes before it, the latest lowest, and the position of its text.

    A text is its words, A-Z lower-cased, each followed by a blank but the last,
    which a line end follows; an empty text is a line end alone. Before the
    first byte lie zeros.
    """
    streams = [bytes(DEPTH) + b" ".join((t or "").encode().lower().split()) + b"\n" for t in texts]
    data = np.frombuffer(b"".join(streams), dtype=np.uint8)
    gram = np.zeros(len(data), dtype=np.int64)
    for back in range(DEPTH + 1):
        gram[back:] |= data[: len(data) - back].astype(np.int64) << 8 * back
    sizes = np.array([len(s) for s in streams])
    own = np.ones(len(data), dtype=bool)
    starts = np.cumsum(sizes) - sizes
    for i in range(DEPTH):
        own[starts + i] = False
    return gram[own], np.repeat(np.arange(len(texts)), sizes - DEPTH)


def _parts(texts: list[str | None]) -> Iterator[tuple[int, list[str | None]]]:
    """Runs of texts of about ``PART`` characters, each with the position of its first."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "") + 1
        if size >= PART:
            yield first, texts[first : i + 1]
            first, size = i + 1, 0
    if first < len(texts):
        yield first, texts[first:]


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    key, count = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key)
    key, count = key[order], count[order]
    first = np.flatnonzero(np.diff(key, prepend=key[0] - 1 if len(key) else 0))
    return key[first], np.add.reduceat(count, first) if len(first) else count


def _counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = np.sort(values)
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.empty(0, np.int64)
    return values[first], np.diff(np.append(first, len(values)))


def count_grams_and_words(docs: DataFrame) -> DataFrame:
    """(kind, key, n, seen): how often each byte gram and each word (by hash) occurs in all of ``docs`` (text, held_out).

    ``n`` counts texts that are not held out, ``seen`` all.
    """
    table = letters(WHITE)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = {(kind, held): ([], []) for kind in (GRAM, WORD) for held in (False, True)}

        def rows(place: tuple, key: np.ndarray, count: np.ndarray) -> pd.DataFrame:
            return pd.DataFrame({"kind": place[0], "key": key, "n": 0 if place[1] else count, "seen": count})

        for batch in batches:
            for held, own in batch.groupby("held_out"):
                for _, texts in _parts(own["text"].tolist()):
                    for kind, values in ((GRAM, byte_grams(texts)[0]), (WORD, word_hashes(texts, table=table, kind=np.uint64)[0].view(np.int64))):
                        place = kind, bool(held)
                        key, count = _counted(values)
                        found[place][0].append(key)
                        found[place][1].append(count)
                        if sum(map(len, found[place][0])) > 2_000_000:
                            key, count = _merged(*found[place])
                            found[place] = ([key], [count])
                            if len(key) > 1_000_000:
                                yield rows(place, key, count)
                                found[place] = ([], [])
        for place, (keys, counts) in found.items():
            if keys:
                yield rows(place, *_merged(keys, counts))

    counted = map_pandas(docs.select("text", "held_out"), run, "kind int, key long, n long, seen long")
    return stored(counted.groupBy("kind", "key").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen")), "corpus-counts")


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """ln of the gamma function for x >= 0.5: Stirling's series three steps up, then back down."""
    up = x + 3
    series = (up - 0.5) * np.log(up) - up + 0.5 * log(2 * pi) + 1 / (12 * up) - 1 / (360 * up**3) + 1 / (1260 * up**5)
    return series - np.log(x * (x + 1) * (x + 2))


class Level:
    """Nodes of one context length: their ``keys``, what they have seen, and how they are weighed.

    A node's Krichevsky-Trofimov estimate of the bits seen there (``one``: that the
    next is 1) is weighed against the product of its longer contexts, half and
    half. ``stop`` is the weight that the data leave on the node itself and
    ``weighted`` the log-probability of the whole. A node without data weighs nothing.
    """

    def __init__(self, keys: np.ndarray, ones: np.ndarray, n: np.ndarray, longer: np.ndarray | None = None):
        self.keys, self.ones, self.n = keys, ones, n
        own = _log_gamma(ones + 0.5) + _log_gamma(n - ones + 0.5) - _log_gamma(n + 1.0) - log(pi)
        own[n == 0] = 0
        self.weighted = own if longer is None else np.logaddexp(own, longer) - log(2)
        self.stop = np.ones(len(n)) if longer is None else np.exp(own - log(2) - self.weighted)
        self.one = (ones + 0.5) / (n + 1.0)

    def shorter(self, keys: np.ndarray) -> tuple[Level, np.ndarray]:
        """The level above, where a node's key is the one of ``keys`` at its place here, and each node's place there."""
        found, at = np.unique(keys, return_inverse=True)
        return Level(found, *[np.bincount(at, weights=x, minlength=len(found)) for x in (self.ones, self.n, self.weighted)]), at


def branches(grams: np.ndarray, n: np.ndarray, bit: int) -> tuple[list[Level], list[np.ndarray]]:
    """The levels of contexts of ``DEPTH`` down to 2 bytes for one bit of the next byte, and each gram's place in them.

    A byte is eight binary decisions, so a node is a context with the bits decided so far.
    """
    context, byte = grams >> 8, grams & 255
    found, at = np.unique(context << 8 | (byte + 256) >> (8 - bit), return_inverse=True)
    ones = np.bincount(at, weights=n * (byte >> (7 - bit) & 1), minlength=len(found))
    levels, places = [Level(found, ones, np.bincount(at, weights=n, minlength=len(found)))], [at]
    for depth in range(DEPTH - 1, 1, -1):
        level, up = levels[-1].shorter(levels[-1].keys & ((1 << 8 * depth + 8) - 1))
        levels.append(level)
        places.append(up[places[-1]])
    return levels, places


def whole_endings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``ending``, regathered so that none is split; about ``GATHERED`` rows or one ending at a time."""
    parts: list[pd.DataFrame] = []
    for batch in batches:
        parts.append(batch)
        if sum(map(len, parts)) >= GATHERED:
            rows = pd.concat(parts)
            last = rows["ending"] == rows["ending"].iloc[-1]
            if not last.all():
                yield rows[~last]
            parts = [rows[last]]
    if parts:
        yield pd.concat(parts)


def gram_scores(grams: DataFrame) -> DataFrame:
    """``grams`` (key, n, seen) with the log10 probability of their last byte after the bytes before it, as ``score``.

    The tree is that of all grams, each ``n`` times. Contexts of two bytes and more
    are dealt by their latest two bytes, so every task holds whole branches of the
    tree. What the branches sum up to gives the contexts of one byte and none, of
    which there are at most 65,536; with them every task scores its own grams. For
    each bit the estimates along the path of ever longer contexts are mixed by the weights at
    which the path stops, and the longest context that has data takes what is left.
    """
    grams = grams.withColumn("ending", F.shiftright("key", 8).bitwiseAND(F.lit(0xFFFF))).repartition("ending").sortWithinPartitions("ending")

    def grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_endings(batches):
            for bit in range(8):
                level = branches(rows["key"].to_numpy(), rows["n"].to_numpy(), bit)[0][-1]
                yield pd.DataFrame({"node": level.keys & 0xFFFF, "ones": level.ones, "n": level.n, "longer": level.weighted})

    sums = map_pandas(grams, grow, "node long, ones double, n double, longer double").groupBy("node").agg(F.sum("ones").alias("ones"), F.sum("n").alias("n"), F.sum("longer").alias("longer"))
    top = sums.orderBy("node").toArrow().to_pandas()
    single = Level(*[top[c].to_numpy() for c in ("node", "ones", "n", "longer")])
    root, _ = single.shorter(single.keys & 255)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_endings(batches):
            key, total = rows["key"].to_numpy(), np.zeros(len(rows))
            for bit in range(8):
                levels, places = branches(key, rows["n"].to_numpy(), bit)
                node = (key >> 8 & 255) << 8 | ((key & 255) + 256) >> (8 - bit)
                path = [(root, np.searchsorted(root.keys, node & 255)), (single, np.searchsorted(single.keys, node)), *zip(levels[::-1], places[::-1], strict=True)]
                mixed, left, latest = np.zeros(len(key)), np.ones(len(key)), np.full(len(key), 0.5)
                for level, at in path:
                    known = level.n[at] > 0
                    share = np.where(known, left * level.stop[at], 0)
                    mixed += share * level.one[at]
                    left -= share
                    latest = np.where(known, level.one[at], latest)
                ones = mixed + left * latest
                total += np.log10(np.where(key >> (7 - bit) & 1, ones, 1 - ones))
            yield pd.DataFrame({"key": key, "seen": rows["seen"].to_numpy(), "score": total})

    return stored(map_pandas(grams, score, "key long, seen long, score double"), "gram-scores")


def most_frequent(rows: DataFrame, count: str, most: int) -> DataFrame:
    """The rows with the highest ``count``, down to the lowest value at which they are still at most ``most``."""
    steps = rows.groupBy(count).agg(F.count("*").alias("rows")).orderBy(F.desc(count)).limit(most).toArrow().to_pandas()
    fits = steps[steps["rows"].cumsum() <= most]
    return rows.where(F.col(count) >= int(fits[count].min())) if len(fits) else rows.limit(0)


class Lookup:
    """A table of at least ``places`` slots from 64-bit keys to rows of numbers; of keys that meet in a slot the first stays."""

    def __init__(self, places: int, width: int, kind: type = np.float32):
        self.shift = np.uint64(64 - max(10, int(places - 1).bit_length()))
        self.keys = np.full(1 << 64 - int(self.shift), -1, dtype=np.int64)
        self.values = np.zeros((len(self.keys), width), dtype=kind)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).view(np.int64)

    def put(self, keys: np.ndarray, values: np.ndarray) -> Lookup:
        slots = self.slots(keys)[::-1]
        self.keys[slots], self.values[slots] = keys[::-1], values[::-1]
        return self

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slots = self.slots(keys)
        return self.keys[slots] == keys, self.values[slots]


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Per row of ``docs``: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, n_bytes and bits_per_byte.

    The model learns from the rows that are not ``held_out``. ``score`` is the
    log10 probability of the text as bytes, under the whole tree that the corpus
    makes, and ``bits_per_byte`` the code length that follows from it.
    ``base_score`` is that of its words and one end under their smoothed
    frequencies in training, n_known of which occur there.

    Each distinct gram of bytes is scored once. The commonest grams and words are
    then looked up in tables of fixed size, and all others joined.

    NULL texts count as empty, and rows with a NULL ``held_out`` as training.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = count_grams_and_words(docs)
    words = counts.where((F.col("kind") == WORD) & (F.col("n") > 0)).select("key", "n")
    n_docs = docs.where(~F.col("held_out")).count()
    distinct, total = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    train_tokens, distinct = total + n_docs, distinct + (n_docs > 0)  # with the end of each text
    unit = log10(train_tokens + distinct + 1)

    grams = counts.where(F.col("kind") == GRAM)
    scores = gram_scores(grams.select("key", "n", "seen"))
    often = most_frequent(scores, "seen", MOST_COMMON_GRAMS).orderBy(F.desc("seen"), "key").select("key", "score").toArrow().to_pandas()
    table_of_grams = Lookup(2 * MOST_COMMON_GRAMS, 1, np.float64).put(often["key"].to_numpy(), often[["score"]].to_numpy())
    del often
    common = most_frequent(words, "n", MOST_COMMON_WORDS).orderBy(F.desc("n"), "key").toArrow().to_pandas()
    vocabulary = Lookup(2 * MOST_COMMON_WORDS, 1, np.float64).put(common["key"].to_numpy(), common[["n"]].to_numpy())
    del common
    model = docs.sparkSession.sparkContext.broadcast((table_of_grams, vocabulary))
    kind, table = docs.schema["doc_id"].dataType.simpleString(), letters(WHITE)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table_of_grams, vocabulary = model.value
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for first, texts in _parts(batch["text"].tolist()):
                n = len(texts)
                grams, writer = byte_grams(texts)
                held, value = table_of_grams.find(grams)
                hashes, owner = word_hashes(texts, table=table, kind=np.uint64)
                known, count = vocabulary.find(hashes.view(np.int64))
                own = batch.iloc[first : first + n]
                yield pd.DataFrame({
                    "row": row + np.arange(n),
                    "doc_id": own["doc_id"].to_numpy(),
                    "held_out": own["held_out"].to_numpy(),
                    "n_tokens": np.bincount(owner, minlength=n) + 1,
                    "n_bytes": np.bincount(writer, minlength=n),
                    "n_known": np.bincount(owner[known], minlength=n) + (n_docs > 0),
                    "common": np.bincount(owner[known], weights=np.log10(count[known, 0] + 1), minlength=n) + log10(n_docs + 1),
                    "score": np.bincount(writer[held], weights=value[held, 0], minlength=n),
                    "rare_words": np.split(hashes.view(np.int64)[~known], np.searchsorted(owner[~known], np.arange(1, n))),
                    "rare_grams": np.split(grams[~held], np.searchsorted(writer[~held], np.arange(1, n))),
                })
                row += n

    schema = f"row long, doc_id {kind}, held_out boolean, n_tokens long, n_bytes long, n_known long, common double, score double, rare_words array<long>, rare_grams array<long>"
    scored = stored(map_pandas(docs, run, schema), "text-scores")
    rare = scored.select("row", F.explode("rare_words").alias("key")).join(words, "key").groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("rest"))
    others = scored.select("row", F.explode("rare_grams").alias("key")).join(scores.select("key", F.col("score").alias("one")), "key").groupBy("row").agg(F.sum("one").alias("others"))
    joined = scored.drop("rare_words", "rare_grams").join(rare, "row", "left").join(others, "row", "left")
    base = F.col("common") + F.coalesce("rest", F.lit(0.0)) - F.col("n_tokens") * unit
    known = F.col("n_known") + F.coalesce("more", F.lit(0))
    score = F.col("score") + F.coalesce("others", F.lit(0.0))
    return joined.select(
        "doc_id", "held_out", "n_tokens", known.alias("n_known"), F.lit(train_tokens).cast("long").alias("train_tokens"), base.alias("base_score"),
        score.alias("score"), "n_bytes", (-score / log10(2) / F.col("n_bytes")).alias("bits_per_byte"),
    )
