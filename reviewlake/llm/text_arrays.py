"""Whole-batch text work on byte arrays: word and shingle hashes without a Python loop over words.

Words are runs of bytes other than space and the controls 9 to 13. A word's hash
is a polynomial over its bytes modulo 2^64, taken as a difference of running
sums, so a batch costs a few numpy passes over its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from reviewlake.shipping import ship_by_value

_BASE = 0x9E3779B97F4A7C15 | 5
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_MIX2 = np.uint64(0x94D049BB133111EB)
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Bytes hashed at a time; bounds the memory of the running sums.
SEGMENT_BYTES = 1 << 20

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int) -> np.ndarray:
    if base not in _powers:
        steps = np.full(SEGMENT_BYTES + 1, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over the whole range (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX
    x = (x ^ (x >> np.uint64(27))) * _MIX2
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts back to back, and where each text starts (one more entry than texts)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    body = np.frombuffer(data, np.uint8) if data is not None and len(texts) else np.zeros(0, np.uint8)
    return (body[offsets[0]:offsets[-1]], offsets - offsets[0]) if len(texts) else (body, np.zeros(1, np.int64))


def _hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes of the byte ranges [starts, ends), which ascend and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    inverse = _power_table(pow(_BASE, -1, 1 << 64))
    power = _power_table(_BASE)
    at = 0
    while at < len(starts):
        origin = starts[at]
        upto = max(at + 1, int(np.searchsorted(ends, origin + SEGMENT_BYTES, "right")))
        if ends[at] - origin > SEGMENT_BYTES:  # one range longer than a segment: fold its segments
            value = np.uint64(0)
            for cut in range(int(origin), int(ends[at]), SEGMENT_BYTES):
                part = data[cut:min(cut + SEGMENT_BYTES, int(ends[at]))]
                value = mix(value + (power[:len(part)] * (part + np.uint64(1))).sum(dtype=np.uint64))
            out[at], at = value, at + 1
            continue
        part = data[origin:ends[upto - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(power[:len(part)] * (part + np.uint64(1)), out=sums[1:])
        first, last = starts[at:upto] - origin, ends[at:upto] - origin
        out[at:upto] = (sums[last] - sums[first]) * inverse[first]
        at = upto
    return mix(out)


def hash_spans(text: bytes, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans [begin, end) of one text; spans ascend, may overlap and are shorter than a segment."""
    out = np.empty(len(begin), np.uint64)
    power, inverse = _power_table(_BASE), _power_table(pow(_BASE, -1, 1 << 64))
    at = 0
    while at < len(begin):
        origin = int(begin[at])
        upto = int(np.searchsorted(end, origin + SEGMENT_BYTES, "right"))
        part = np.frombuffer(text, np.uint8, int(end[upto - 1]) - origin, origin)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(power[:len(part)] * (part + np.uint64(1)), out=sums[1:])
        first, last = begin[at:upto] - origin, end[at:upto] - origin
        out[at:upto] = mix((sums[last] - sums[first]) * inverse[first] + last.astype(np.uint64) - first.astype(np.uint64))
        at = upto
    return out


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the first word of each text (one more entry than texts)."""
    gap = np.ones(len(data) + 2, bool)
    gap[1:-1] = _SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(~gap[1:] & (gap[:-1] | cut))
    ends = np.flatnonzero(~gap[:-1] & (gap[1:] | cut))
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word with A-Z lower-cased, and the first word of each text."""
    starts, ends, first = word_spans(data, offsets)
    return _hash_ranges(_LOWER[data], starts, ends), first


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """Each text's distinct `size`-word shingles as sorted hashes.

    A text with fewer words has its whole word sequence as its one shingle; a
    null text or one without words has none.
    """
    data, offsets = text_bytes(texts)
    at = 0
    while at < len(offsets) - 1:
        upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + 4 * SEGMENT_BYTES, "right")) - 1)
        words, first = word_hashes(data[offsets[at]:offsets[upto]], offsets[at:upto + 1] - offsets[at])
        chained = words.copy()
        last = np.repeat(first[1:], np.diff(first))
        for step in range(1, size):
            more = np.flatnonzero(np.arange(len(words)) + step < last)
            chained[more] = mix(chained[more] * _MIX + words[more + step])
        for a, b in zip(first[:-1], first[1:]):
            yield np.unique(chained[a:max(a + 1, b - size + 1)]) if b > a else chained[:0]
        at = upto


def winnow(text: bytes, gram: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and offsets of the `gram`-byte runs that winnowing chooses: the smallest of every
    `window` neighbours, the rightmost of equal ones. A shorter text is one run; an empty one has none."""
    return winnow_windows(text, gram, window)[:2]


def winnow_windows(text: bytes, gram: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As `winnow`, with the first window that chose each run; the windows up to the next one's chose it too."""
    data = np.frombuffer(text, np.uint8)
    if len(data) <= gram:
        one = np.zeros(min(len(data), 1), np.int64)
        return _hash_ranges(data, one, one + len(data)), one, one
    power, inverse = _power_table(_BASE), _power_table(pow(_BASE, -1, 1 << 64))
    chosen, places, windows = [], [], []
    step = SEGMENT_BYTES - gram - window
    for origin in range(0, max(1, len(data) - gram - window + 2), step):
        part = data[origin:origin + step + gram + window - 2]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(power[:len(part)] * (part + np.uint64(1)), out=sums[1:])
        hashes = mix((sums[gram:] - sums[:-gram]) * inverse[:len(part) - gram + 1])
        # The low bits hold how far a run is from the end, so that of equal hashes the rightmost is smallest.
        low = np.uint64(SEGMENT_BYTES - 1)
        least = (hashes & ~low) | (low - np.arange(len(hashes), dtype=np.uint64))
        width, reach = min(window, len(hashes)), 1
        while reach < width:
            jump = min(reach, width - reach)
            least = np.minimum(least[:-jump], least[jump:])
            reach += jump
        at = (low - (least & low)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        chosen.append(hashes[at[first]])
        places.append(at[first] + origin)
        windows.append(first + origin)
    hashes, at, first = map(np.concatenate, (chosen, places, windows))
    new = np.concatenate([[True], at[1:] != at[:-1]])
    return hashes[new], at[new], first[new]


ship_by_value(__name__)
