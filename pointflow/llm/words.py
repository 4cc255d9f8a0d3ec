"""Words and lines of whole Arrow batches of texts, found and hashed with NumPy.

A *span* is a word or a line, given by its byte range in the batch. Words are runs of
bytes other than space and ``\\x09-\\x0D``; these never occur inside a UTF-8 sequence,
so working on bytes gives the same words as working on characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 6 << 20
WHITE_SPACE = b" \t\n\x0b\x0c\r"
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def pieces(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows holding about ``size`` bytes of text, one row at least."""
    for batch in batches:
        ends = np.cumsum(np.diff(_offsets(_large(batch.column(text)))))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(at, to - at)
            at = to


def _large(texts: pa.Array) -> pa.Array:
    return texts.cast(pa.large_string()).fill_null("")


def _offsets(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts and the offset of each text in them; a null counts as empty."""
    texts = _large(texts)
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = _offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def find_spans(data: np.ndarray, offsets: np.ndarray, between: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``starts, ends, first``: byte ranges between separators; text d has spans first[d] to first[d + 1]."""
    separator = np.zeros(256, bool)
    separator[list(between)] = True
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(separator[data], out=inside[1:-1])
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
    return starts, ends, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    x = (x ^ (x >> _HALF)) * _ODD
    return x ^ (x >> np.uint64(29))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, read eight at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    left = ends - starts
    hashes = mix(left.astype(np.uint64) + _BASE)
    which, at = np.arange(len(starts)), starts
    while len(which):
        rest = left[which]
        value = eight[at]
        short = rest < 8
        value[short] &= (np.uint64(1) << (rest[short].astype(np.uint64) * np.uint64(8))) - np.uint64(1)
        hashes[which] = mix((hashes[which] ^ value) * _BASE)
        more = rest > 8
        which, at = which[more], at[more] + 8
        left[which] -= 8
    return hashes


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hashes modulo 2**64 of every ``width`` consecutive values.

    Entry i is the sum of ``hashes[i + j] * B**(width - 1 - j)``. Windows of 1, 2, 4, ...
    values are joined according to the binary digits of ``width``.
    """
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    result, done, power, size = None, 0, hashes, 1
    while done < width:
        if width & size:
            if result is None:
                result = power
            else:
                n = len(hashes) - done - size + 1
                result = result[:n] * _to_the(size) + power[done : done + n]
            done += size
        if done < width:
            power = power[: len(power) - size] * _to_the(size) + power[size:]
            size *= 2
    return mix(result)


def _to_the(n: int) -> np.uint64:
    return np.uint64(pow(int(_BASE), n, 1 << 64))


def window_starts(first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first span, and text, of each window of ``width`` spans that lies in one text."""
    counts = np.maximum(np.diff(first) - width + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    before = np.cumsum(counts) - counts
    return np.arange(len(text)) + (first[:-1] - before)[text], text
