"""Fixed-length training sequences whose neighbouring documents resemble each other."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import erf

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.hashing import word_hashes
from shoplake.llm.tables import map_pandas, stored
from shoplake.llm.tokens import default_tokenizer, tokenizer

VECTOR = 256
DIMENSIONS = 5
BITS = 12
END = 1


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of points with coordinates in 0..2^bits-1, one row each.

    Goes from the highest bit down, exchanging or inverting the lower bits of
    the axes so that each sub-cube is entered where the last one was left, then
    reads the Gray code across the axes.
    """
    x = points.T.astype(np.int64).copy()
    dims = len(x)
    for b in range(bits - 1, 0, -1):
        low = (1 << b) - 1
        for axis in range(dims):
            high = (x[axis] >> b) & 1
            swap = np.where(high == 1, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(high == 1, low, swap)
            x[axis] ^= swap
    for axis in range(1, dims):
        x[axis] ^= x[axis - 1]
    flip = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> b) & 1, (1 << b) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for axis in range(dims):
            key = key << 1 | (x[axis] >> b) & 1
    return key


_PROBES = np.random.default_rng(7).standard_normal((VECTOR, 16))
_NORMAL = np.array([0.5 * (1 + erf(z / 2**0.5)) for z in np.linspace(-5, 5, 2001)])


def document_vectors(texts) -> np.ndarray:
    """Hashed word counts of each text, damped and scaled to length 1; zero for texts without words."""
    hashes, docs = word_hashes(texts)
    cells = docs * VECTOR + (hashes % np.uint32(VECTOR)).astype(np.int64)
    vectors = np.log1p(np.bincount(cells, minlength=len(texts) * VECTOR).reshape(-1, VECTOR))
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass
class Projection:
    """The mean document and the directions in which documents differ most, scaled to a deviation of 1."""

    mean: np.ndarray
    directions: np.ndarray

    def curve_keys(self, texts) -> np.ndarray:
        """Each text's place on the curve. The normal distribution function spreads the coordinates over the cube."""
        share = np.interp((document_vectors(texts) - self.mean) @ self.directions, np.linspace(-5, 5, len(_NORMAL)), _NORMAL)
        return hilbert_keys(np.minimum(share * 2**BITS, 2**BITS - 1).astype(np.int64), BITS)


def fit_projection(docs: DataFrame) -> Projection:
    """The projection for all ``docs``, from sums that each task takes over its texts.

    The covariance of the vectors is not gathered, only its product with a few
    random directions, which tells the main ones well enough.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((VECTOR, 1 + _PROBES.shape[1]))
        n = 0
        for batch in batches:
            vectors = document_vectors(batch["text"].tolist())
            sums += vectors.T @ np.column_stack([np.ones(len(vectors)), vectors @ _PROBES])
            n += len(vectors)
        values = np.append(sums.ravel(), n)
        yield pd.DataFrame({"cell": np.arange(len(values)), "value": values})

    cells = map_pandas(docs.select("text"), run, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    values = cells.toArrow().to_pandas().sort_values("cell")["value"].to_numpy()
    if not len(values) or not values[-1]:
        return Projection(np.zeros(VECTOR), np.zeros((VECTOR, DIMENSIONS)))
    sums = values[:-1].reshape(VECTOR, -1) / values[-1]
    mean = sums[:, 0]
    sketch = sums[:, 1:] - np.outer(mean, mean @ _PROBES)
    spread, directions = np.linalg.eigh(sketch @ np.linalg.pinv(_PROBES.T @ sketch, rcond=1e-9, hermitian=True) @ sketch.T)
    main = slice(-1, -1 - DIMENSIONS, -1)
    return Projection(mean, directions[:, main] / np.sqrt(np.maximum(spread[main], 1e-9)))


def pack_along_curve(docs: DataFrame, length: int = 2048, path: str | None = None) -> DataFrame:
    """Pieces (doc_id, start, ids, doc_tokens, sequence_id, offset) of sequences of at most ``length`` token ids.

    Documents are range-partitioned and sorted by their place on a Hilbert
    curve through the few directions in which their words differ most, then laid end to end and cut every ``length`` ids, so a sequence
    holds like documents and only the last one of a partition is short. Each
    document's ids end with an end mark; every id lies in exactly one piece.
    ``ids`` are little-endian unsigned 32-bit numbers. Equal texts are kept
    apart by doc_id, which lets Spark split a large group over partitions.

    NULL and empty texts are an end mark alone. ``path`` is the tokenizer file.
    """
    path = path or default_tokenizer()
    projection = fit_projection(docs)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(curve=projection.curve_keys(batch["text"].tolist()))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = tokenizer(path).ids
        sequence, offset = TaskContext.get().partitionId() << 33, 0
        for batch in batches:
            pieces = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids, start = np.append(encode(text), np.uint32(END)).astype("<u4"), 0
                while start < len(ids):
                    part = ids[start : start + length - offset]
                    pieces.append((doc_id, start, part.tobytes(), len(ids), sequence, offset))
                    start, offset = start + len(part), offset + len(part)
                    if offset == length:
                        sequence, offset = sequence + 1, 0
            yield pd.DataFrame(pieces, columns=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

    placed = stored(map_pandas(docs.select("doc_id", "text"), place, f"doc_id {kind}, text string, curve long"), "curve-places")
    ordered = placed.repartitionByRange("curve", "doc_id").sortWithinPartitions("curve", "doc_id", "text")
    return map_pandas(ordered, pack, f"doc_id {kind}, start long, ids binary, doc_tokens long, sequence_id long, offset long")
