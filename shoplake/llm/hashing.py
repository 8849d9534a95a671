"""Word hashes of many texts at once, computed on their bytes with numpy."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_MIX = 0xD6E8FEB86659FD93
_PART = 1 << 18


def letters(between: bytes) -> np.ndarray:
    """Every byte's value in a word: A-Z as a-z, 0 for the bytes that lie ``between`` words, others as they are."""
    table = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8).copy()
    table[list(between)] = 0
    return table


#: Letters, digits and bytes beyond ASCII.
ALPHANUMERIC = letters(bytes(b for b in range(128) if not chr(b).isalnum()))


def powers(n: int, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2^32 or 2^64."""
    bits = 8 * np.dtype(kind).itemsize
    up, down = np.full(n, _BASE % 2**bits, kind), np.full(n, pow(_BASE, -1, 1 << bits), kind)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up, dtype=kind), np.multiply.accumulate(down, dtype=kind)


def word_hashes(texts: Iterable[str | None], stems: Sequence[int] = (), table: np.ndarray = ALPHANUMERIC, kind: type = np.uint32) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, docs): a hash of every word, 32 or 64 bits wide by ``kind``, and the position of its text.

    For each length in ``stems``, the first so many bytes of longer words are
    hashed as well. Words are runs of bytes that ``table`` does not map to 0;
    A-Z count as a-z. NULL has none. Texts are joined into parts of some
    hundred thousand bytes, whose work arrays stay in the processor's cache; one
    longer text makes one part.
    """
    hashes, docs, part, size, first = [], [], [], 0, 0
    up = down = np.empty(0, kind)
    values, mix, half = table.astype(kind), kind(_MIX % 2 ** (8 * np.dtype(kind).itemsize)), kind(4 * np.dtype(kind).itemsize - 1)

    def flush() -> None:
        nonlocal up, down
        data = values[np.frombuffer(b"\n".join(part) + b"\n", dtype=np.uint8)]
        if len(up) < len(data):
            up, down = powers(max(len(data), 2 * _PART), kind)
        word = data != 0
        edges = np.flatnonzero(np.diff(word, prepend=False))
        starts, ends = edges[::2], edges[1::2]
        total = np.concatenate([np.zeros(1, kind), np.cumsum(data * up[: len(data)], dtype=kind)])
        owner = first + np.searchsorted(np.cumsum([len(t) + 1 for t in part]), starts, side="right")
        for stem in (0, *stems):
            long = slice(None) if not stem else np.flatnonzero(ends - starts > stem)
            begin, end = starts[long], starts[long] + stem if stem else ends
            h = (total[end] - total[begin]) * down[begin] + kind(stem)
            h = (h ^ (h >> half)) * mix
            hashes.append(h ^ (h >> half))
            docs.append(owner[long])

    for text in texts:
        part.append((text or "").encode())
        size += len(part[-1]) + 1
        if size >= _PART:
            flush()
            part, size, first = [], 0, first + len(part)
    if part:
        flush()
    if not hashes:
        return np.empty(0, kind), np.empty(0, np.int64)
    return np.concatenate(hashes), np.concatenate(docs)
