"""Words of whole texts as numpy arrays, for operators that hash or count them inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are handled in groups of about this many bytes, so that a task's arrays stay small.
GROUP_BYTES = 1 << 21

_WHITE = b" \t\n\x0b\x0c\r"
#: Bytes of words between white space, and bytes of ASCII letters and digits or any other alphabet.
NOT_WHITE = np.array([b not in _WHITE for b in range(256)])
ALPHANUMERIC = np.array([b > 0x7F or chr(b).isalnum() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

_random = np.random.default_rng(20)
_BYTE = _random.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, GROUP_BYTES + 1), _powers(_INVERSE, GROUP_BYTES + 1)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all of its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def groups(texts: pa.Array, size: int = GROUP_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of rows of about ``size`` bytes (one row at least): the first row's index and the texts, null as empty."""
    texts = texts.cast(pa.binary())
    lengths = np.asarray(texts.fill_null(b"").value_lengths()) if hasattr(texts, "value_lengths") else None
    if lengths is None:
        import pyarrow.compute as pc

        lengths = np.asarray(pc.binary_length(texts).fill_null(0))
    ends, start = np.cumsum(lengths, dtype=np.int64), 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield start, [x or b"" for x in texts[start:stop].to_pylist()]
        start = stop


def spans(text: bytes, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where the words of ``text`` start and end."""
    inside = np.zeros(len(text) + 2, np.int8)
    inside[1:-1] = letters[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def hashed(texts: list[bytes], letters: np.ndarray = NOT_WHITE) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the lower-cased (A-Z) words of all texts, and where each text's words begin (n + 1 positions)."""
    joined = b" ".join(texts)
    starts, ends = spans(joined, letters)
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):  # a text may be longer than the tables of powers
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, base + GROUP_BYTES, side="right")))
        s, e = starts[first:last] - base, ends[first:last] - base
        up, down = (_UP, _DOWN) if e[-1] <= GROUP_BYTES else (_powers(_BASE, e[-1] + 1), _powers(_INVERSE, e[-1] + 1))
        part = np.frombuffer(joined, np.uint8, e[-1], base)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE[_LOWER[part]] * up[: len(part)], out=total[1:])
        out[first:last] = mixed((total[e] - total[s]) * down[s])
        first = last
    bounds = np.cumsum([0, *(len(x) + 1 for x in texts)])
    return out, np.searchsorted(starts, bounds)


def shingles(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of every run of ``k`` words; of all words as one run if there are fewer."""
    k = min(k, len(words))
    if not k:
        return words
    out = words[: len(words) - k + 1].copy()
    for i in range(1, k):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[i : len(words) - k + 1 + i]
    return mixed(out)
