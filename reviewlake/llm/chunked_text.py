"""Encoding long texts through a bounded cache of their words.

Byte-level tokenizers never join a space that follows a word with the text before
it, so a text can be cut at such spaces and each part encoded once. Parts repeat
often, so most of a corpus is read from the cache.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import Any

import numpy as np

from reviewlake.shipping import ship_by_value

# Parts that a cache keeps.
CACHE_PARTS = 600_000
# A space before more white space, or at the end, may belong to a longer run.
_RUN = re.compile(r" (?:\s|$)")


class RecentParts:
    """What is known of the text parts used last, at most about `most` of them.

    Many words of a corpus occur once. Parts that are used again outlive them.
    """

    def __init__(self, most: int):
        self._half = most // 2
        self._before: dict[str, Any] = {}
        self.known: dict[str, Any] = {}

    def unknown(self, parts: set[str]) -> list[str]:
        """The parts that are not known; all others are in `known` until the next call."""
        missing = parts.difference(self.known)
        if missing and len(self.known) > self._half:
            self._before, self.known, missing = self.known, {}, parts
        before = self._before
        self.known.update([(p, before[p]) for p in missing if p in before])
        return [p for p in missing if p not in before]


class ChunkedEncoder:
    """Encodes texts with `encode`, which turns strings into their ids as little-endian 32-bit integers.

    `special` maps strings that a tokenizer reads as one id wherever they occur.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], special: dict[str, int]):
        self._encode = encode
        self._special = {s: np.array([i], "<u4").tobytes() for s, i in special.items()}
        self._cut = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")")
        self._whole = RecentParts(CACHE_PARTS)
        self._spaced = RecentParts(CACHE_PARTS)

    def _learn(self, cache: RecentParts, parts: set[str], lead: str) -> dict[str, bytes]:
        missing = cache.unknown(parts)
        if missing:
            cache.known.update(zip(missing, self._encode([lead + p for p in missing])))
        return cache.known

    def encode(self, text: str) -> np.ndarray:
        """The ids of one text as unsigned 32-bit integers."""
        out = []
        for section in self._cut.split(text) if self._special and self._cut.search(text) else [text]:
            if section in self._special:
                out.append(self._special[section])
            elif _RUN.search(section):
                out += self._encode([section])
            elif section:
                first, *rest = section.split(" ")
                out.append(self._learn(self._whole, {first}, "")[first])
                out += map(self._learn(self._spaced, set(rest), " ").__getitem__, rest)
        return np.frombuffer(b"".join(out), "<u4")


ship_by_value(__name__)
