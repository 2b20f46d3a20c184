"""Finding license notices by patience alignment.

Words that occur once in a passage and once in a notice anchor the two; the longest
run of anchors in the same order is kept, and the gaps between anchors are aligned
the same way. The share of the notice's words that align is its coverage. The phrases
that tell licenses apart, such as name and version, must stand in the passage word by
word; alignment starts from there. Of overlapping notices the one with most words stays.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reviewlake.llm.license_names import NOTICES, PHRASES
from reviewlake.llm.text_arrays import text_bytes, word_hashes
from reviewlake.shipping import ship_by_value

# Share of a notice's words that must align.
COVERAGE = 0.8
# Bytes of words; a dot or hyphen belongs to a word only between two of them.
_WORD = np.zeros(256, bool)
_WORD[[*b"+", *range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_JOINT = np.zeros(256, bool)
_JOINT[list(b".-")] = True


def align(text: list, notice: list) -> list[tuple[int, int]]:
    """Pairs of places in `text` and `notice` with equal words, ascending in both."""
    pairs, work = [], [(0, len(text), 0, len(notice))]
    while work:
        a, a_end, b, b_end = work.pop()
        while a < a_end and b < b_end and text[a] == notice[b]:
            pairs.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == notice[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            pairs.append((a_end, b_end))
        in_text, in_notice = Counter(text[a:a_end]), Counter(notice[b:b_end])
        place = {word: b + i for i, word in enumerate(notice[b:b_end])}
        anchors = [(a + i, place[w]) for i, w in enumerate(text[a:a_end]) if in_text[w] == 1 and in_notice.get(w) == 1]
        ends, back, tops = [], [], []  # the longest ascending run, by the smallest end of each length
        for i, (_, at) in enumerate(anchors):
            length = bisect_left(ends, at)
            back.append(tops[length - 1] if length else None)
            ends[length:length + 1], tops[length:length + 1] = [at], [i]
        i = tops[-1] if tops else None
        right = a_end, b_end
        while i is not None:
            left = anchors[i]
            pairs.append(left)
            work.append((left[0] + 1, right[0], left[1] + 1, right[1]))
            right, i = left, back[i]
        if anchors:
            work.append((a, right[0], b, right[1]))
    return sorted(pairs)


def _find(words: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where `phrase` stands in `words`."""
    at = np.flatnonzero(words[:max(0, len(words) - len(phrase) + 1)] == phrase[0])
    for i in range(1, len(phrase)):
        at = at[words[at + i] == phrase[i]]
    return at


def _outward(text: np.ndarray, notice: np.ndarray) -> list[tuple[int, int]]:
    """As `align`, from a common start, without last words that stand much farther off in the text than in the notice."""
    pairs = [(-1, -1), *align(text.tolist(), notice.tolist())]
    while len(pairs) > 1 and pairs[-1][0] - pairs[-2][0] > 2 * (pairs[-1][1] - pairs[-2][1]) + 3:
        pairs.pop()
    return pairs[1:]


def _passages(words: np.ndarray, notice: np.ndarray, phrases: list[tuple[int, int]], coverage: float) -> Iterator[tuple[int, int, int]]:
    """(start, end, aligned words) of every passage in `words` that holds all `phrases` of `notice` and covers enough of it."""
    a, b = phrases[0]
    slack = len(notice) // 2 + 3
    for at in _find(words, notice[a:b]).tolist():
        end = at + b - a
        before, after = words[max(0, at - a - slack):at][::-1], words[end:end + len(notice) - b + slack]
        if min(len(before), a) + b - a + min(len(after), len(notice) - b) < coverage * len(notice):
            continue
        place = {a - 1 - j: at - 1 - i for i, j in _outward(before, notice[:a][::-1])}
        place |= {a + i: at + i for i in range(b - a)}
        place |= {b + j: end + i for i, j in _outward(after, notice[b:])}
        if len(place) >= coverage * len(notice) and all(
                place.get(i, -1) - i == place.get(first, -1) - first for first, last in phrases for i in range(first, last)):
            yield min(place.values()), max(place.values()) + 1, len(place)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes without punctuation, and the first word of each text."""
    data, offsets = text_bytes(texts)
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = _WORD[data]
    inner = word[:-2] & word[2:] & _JOINT[data]
    inner[offsets[offsets > 0] - 1] = False  # neighbours from another text don't count
    inner[offsets[offsets < len(data)]] = False
    return word_hashes(np.where(word[1:-1] | inner, data, np.uint8(32)), offsets)


def _templates(notices: dict[str, list[str]], phrases: dict[str, list[str]]) -> list[tuple[str, np.ndarray, list[tuple[int, int]]]]:
    """(license, words, places of its phrases) of every notice."""
    out = []
    for name, texts in notices.items():
        words, first = _words(pa.array([*texts, *phrases[name]]))
        parts = [words[a:b] for a, b in zip(first[:-1], first[1:])]
        for text, notice in zip(texts, parts):
            held = [(int(at[0]), int(at[0]) + len(p)) for p in parts[len(texts):] if len(at := _find(notice, p))]
            if not held:
                raise ValueError(f"no phrase of {name} in: {text[:80]}")
            out.append((name, notice, held))
    return out


def license_notices(documents: DataFrame, notices: dict[str, list[str]] = NOTICES, coverage: float = COVERAGE,
                    phrases: dict[str, list[str]] = PHRASES) -> DataFrame:
    """(doc_id, licenses): every notice in a document, with the words it spans and its coverage.

    Case, punctuation and comment signs do not matter. A document without notices,
    with a null text or without words has an empty list.
    """
    templates = _templates(notices, phrases)
    kind = pa.list_(pa.struct([("license", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("coverage", pa.float64())]))
    # Only texts with all words of a notice's first phrase are searched for it.
    leading = [notice[held[0][0]:held[0][1]] for _, notice, held in templates]
    vocabulary = np.unique(np.concatenate(leading))
    uses = np.array([np.isin(vocabulary, phrase) for phrase in leading], dtype=np.float32)
    least = uses.sum(axis=1)

    def licenses(words: np.ndarray, candidates: np.ndarray) -> list[dict]:
        hits = []
        for t in candidates:
            name, notice, held = templates[t]
            hits += [(-n, -n / len(notice), a, b, name) for a, b, n in _passages(words, notice, held, coverage)]
        taken, found = np.zeros(len(words), bool), []
        for _, covered, a, b, name in sorted(hits):
            if not taken[a:b].any():
                taken[a:b] = True
                found.append({"license": name, "first_word": a, "end_word": b, "coverage": -covered})
        return sorted(found, key=lambda hit: hit["first_word"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                words, first = _words(part.column("text"))
                place = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                known = np.flatnonzero(vocabulary[place] == words)
                has = np.zeros((len(part), len(vocabulary)), np.float32)
                has[np.searchsorted(first, known, "right") - 1, place[known]] = 1
                fits = has @ uses.T >= least
                found = [licenses(words[first[row]:first[row + 1]], np.flatnonzero(fits[row])) if fits[row].any() else []
                         for row in range(len(part))]
                yield pa.record_batch([part.column("doc_id"), pa.array(found, kind)], names=["doc_id", "licenses"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, licenses array<struct<license: string, first_word: long, end_word: long, coverage: double>>")


ship_by_value(__name__)
