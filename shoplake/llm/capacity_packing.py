"""Fixed-length training sequences packed tightly, as binary rows of token ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from shoplake.llm.tables import map_pandas
from shoplake.llm.tokens import default_tokenizer, tokenizer

END = 1
PADDING = 0
BUFFERED_IDS = 4_000_000


class Capacities:
    """Open sequences by free places, as a segment tree over the amount that is free.

    A node counts the sequences below it, so the one with the least sufficient
    room is found by one walk from leaf to root and back.
    """

    def __init__(self, length: int):
        self.width = 1 << length.bit_length()
        self.counts = [0] * (2 * self.width)
        self.open: list[list[int]] = [[] for _ in range(self.width)]

    def _change(self, free: int, by: int) -> None:
        node = self.width + free
        while node:
            self.counts[node] += by
            node >>= 1

    def add(self, free: int, sequence: int) -> None:
        self.open[free].append(sequence)
        self._change(free, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (sequence, free) with the least free places that hold ``size``, or None."""
        node = self.width + size
        while not self.counts[node]:
            while node & 1:  # a right child: nothing further right below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.width:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        free = node - self.width
        self._change(free, -1)
        return self.open[free].pop(), free


def best_fit_decreasing(sizes: np.ndarray, length: int) -> tuple[np.ndarray, int]:
    """(sequence of each item, number of sequences): the largest items first, each where the least room is left over."""
    room, found, n = Capacities(length), np.zeros(len(sizes), dtype=np.int64), 0
    for item in np.argsort(-sizes, kind="stable"):
        size = int(sizes[item])
        place = room.take(size)
        sequence, free = place or (n, length)
        n += place is None
        found[item] = sequence
        if free > size:
            room.add(free - size, sequence)
    return found, n


def pack_by_capacity(docs: DataFrame, length: int = 2048, path: str | None = None) -> DataFrame:
    """Sequences of ``length`` ids, one row each: the rows of a packed id matrix with what a trainer needs beside it.

    * sequence_id, and doc_ids and starts: which documents lie in it, from which of their ids on;
    * input_ids: ``length`` little-endian unsigned 32-bit ids, padded with zeros;
    * cu_seqlens: where each segment begins, and the end of the last;
    * position_ids: as many 16- or 32-bit positions, which begin anew in every segment.

    Documents end with an end mark and are cut into pieces of ``length`` if they
    are longer, so joining the pieces gives back every id. Each task packs its
    own documents, a few million ids at a time, best fit first by decreasing
    size; nothing is shuffled. NULL and empty texts are an end mark alone.
    ``path`` is the tokenizer file.
    """
    path = path or default_tokenizer()
    kind = docs.schema["doc_id"].dataType.simpleString()
    places = np.arange(length, dtype="<u2" if length <= 1 << 16 else "<u4")

    def packed(pieces: list[tuple], first: int) -> pd.DataFrame:
        sequence, n = best_fit_decreasing(np.array([len(p[2]) for p in pieces]), length)
        inside: list[list[tuple]] = [[] for _ in range(n)]
        for piece, at in zip(pieces, sequence, strict=True):
            inside[at].append(piece)
        rows = []
        for i, own in enumerate(inside):
            ends = np.cumsum([0, *(len(p[2]) for p in own)], dtype=np.int32)
            ids, positions = np.full(length, PADDING, dtype="<u4"), np.zeros_like(places)
            for (_, _, part), start, end in zip(own, ends[:-1], ends[1:], strict=True):
                ids[start:end], positions[start:end] = part, places[: end - start]
            rows.append((first + i, [p[0] for p in own], [p[1] for p in own], ids.tobytes(), ends, positions.tobytes()))
        return pd.DataFrame(rows, columns=["sequence_id", "doc_ids", "starts", "input_ids", "cu_seqlens", "position_ids"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, pieces, held = tokenizer(path).ids, [], 0
        sequence = TaskContext.get().partitionId() << 33
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.append(encode(text), np.uint32(END)).astype("<u4")
                pieces += [(doc_id, at, ids[at : at + length]) for at in range(0, len(ids), length)]
                held += len(ids)
                if held >= BUFFERED_IDS:
                    yield (rows := packed(pieces, sequence))
                    pieces, held, sequence = [], 0, sequence + len(rows)
        if pieces:
            yield packed(pieces, sequence)

    schema = f"sequence_id long, doc_ids array<{kind}>, starts array<long>, input_ids binary, cu_seqlens array<int>, position_ids binary"
    return map_pandas(docs.select("doc_id", "text"), run, schema)
