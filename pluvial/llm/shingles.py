"""Word n-gram sets of texts as sorted 64-bit hashes, computed over whole Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes hashed at once; a longer text is taken alone.
CHUNK = 1 << 20

_M = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: A random number for each byte; A-Z share those of a-z, which lower-cases them.
_CODE = np.random.default_rng(11).integers(0, 2**63, 256, dtype=np.uint64)
_CODE[ord("A"):ord("Z") + 1] = _CODE[ord("a"):ord("z") + 1]


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _M
    h = (h ^ (h >> np.uint64(29))) * _M
    return h ^ (h >> np.uint64(32))


def text_buffers(column) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of an Arrow string column without nulls, without copying."""
    wide = str(column.type).startswith("large")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), at.astype(np.int64)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> Iterator[np.ndarray]:
    """Each text's set of ``n`` consecutive words.

    Words are what stands between ASCII white space, A-Z lower-cased.  A text of
    fewer words has its whole sequence as one element; one without words has none.
    """
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK, "right")) - 1)
        at = offsets[first:last + 1] - offsets[first]
        yield from _sets(data[offsets[first]:offsets[last]], at, n)
        first = last


def _sets(b: np.ndarray, at: np.ndarray, n: int) -> Iterator[np.ndarray]:
    space = _SPACE[b]
    edge = np.zeros(len(b) + 1, bool)
    edge[at] = True
    starts = np.flatnonzero(~space & (np.concatenate([[True], space[:-1]]) | edge[:-1])) if len(b) else np.zeros(0, int)
    ends = np.flatnonzero(~space & (np.concatenate([space[1:], [True]]) | edge[1:])) + 1 if len(b) else starts
    # A word's hash is a polynomial in its bytes: a difference of running sums, shifted back to power 0.
    power = np.cumprod(np.full(len(b) + 1, _BASE, np.uint64))
    back = np.cumprod(np.full(len(b) + 1, pow(_BASE, -1, 2**64), np.uint64))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODE[b] * power[:-1])])
    words = mixed((total[ends] - total[starts]) * back[starts])
    runs = words[:max(0, len(words) - n + 1)]
    for j in range(1, n):
        runs = runs * _M + words[j:len(runs) + j]
    runs = mixed(runs)
    bounds = np.searchsorted(starts, at)
    for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
        if hi - lo >= n:
            yield np.unique(runs[lo:hi - n + 1])
        else:
            whole = np.full(min(1, hi - lo), hi - lo, np.uint64)
            for w in words[lo:hi]:
                whole = whole * _M + w
            yield mixed(whole)
