"""Words of whole texts as 64-bit hashes, computed on Arrow buffers without a Python object per word.

A word is a run of bytes other than space and U+0009 to U+000D; A-Z count as a-z.
Equal words have equal hashes in every process; among a billion different
words a collision is expected about once in forty runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """A random value per byte, equal for both cases of a letter, and the bytes that part words."""
    values = mix(np.arange(1, 257, dtype=np.uint64))
    values[65:91] = values[97:123]
    space = np.zeros(256, dtype=bool)
    space[[32, *range(9, 14)]] = True
    return values, space


@cache
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(length, x)]), dtype=np.uint64) for x in (_BASE, inverse))


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values over their whole range, one to one."""
    out = values ^ (values >> np.uint64(31))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(29)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(32)
    return out


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, end to end, and each text's start with the end last. Nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def word_spans(data: np.ndarray, bounds: np.ndarray, space: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; no word crosses a text's bound. space: which of the 256 bytes part words."""
    if not len(data):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    inside = ~(_tables()[1] if space is None else space)[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = bounds[:-1][bounds[:-1] < len(data)]
    first[heads] = inside[heads]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for each span of bytes. Spans are in order and do not overlap."""
    out = np.empty(len(starts), dtype=np.uint64)
    values = _tables()[0]
    done = 0
    while done < len(starts):
        origin = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, origin + BLOCK_BYTES, side="right")))
        length = int(ends[upto - 1] - origin)
        powers, inverses = _powers(max(BLOCK_BYTES, 1 << (length - 1).bit_length()))
        sums = np.zeros(length + 1, dtype=np.uint64)
        np.cumsum(values[data[origin : origin + length]] * powers[:length], out=sums[1:])
        s, e = starts[done:upto] - origin, ends[done:upto] - origin
        out[done:upto] = (sums[e] - sums[s]) * inverses[s]
        done = upto
    return mix(out)


def word_hashes(texts: pa.Array, space: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and where each text's words start, with the end last."""
    data, bounds = text_bytes(texts)
    starts, ends = word_spans(data, bounds, space)
    return hash_spans(data, starts, ends), np.searchsorted(starts, bounds)


def text_slices(texts: pa.Array, most_bytes: int = 2 << 20) -> Iterator[pa.Array]:
    """Cut texts into runs of whole texts of about most_bytes, so that working memory stays bounded."""
    _, bounds = text_bytes(texts)
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(bounds, bounds[begin] + most_bytes, side="right")) - 1)
        yield texts.slice(begin, end - begin)
        begin = end
