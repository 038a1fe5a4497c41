"""License scan: winnowed template fingerprints pick candidates, banded alignment measures them."""

from __future__ import annotations

import bisect
import heapq
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from orderstar.config import ship_by_value
from orderstar.llm.common import NOT_ALPHANUMERIC, read_documents, shingles_of, text_slices, words_of
from orderstar.llm.license_templates import LICENSE_TEMPLATES

GRAM_WORDS = 3
WINNOW_WINDOW = 4
BAND = 8
MIN_COVERAGE = 0.9


def winnow(grams: np.ndarray, window: int = WINNOW_WINDOW) -> np.ndarray:
    """Positions of the smallest hash in every window, the rightmost among equals."""
    return np.unique([lo + len(part) - 1 - int(part[::-1].argmin())
                      for lo in range(max(1, len(grams) - window + 1)) if len(part := grams[lo:lo + window])])


def align(template: np.ndarray, text: np.ndarray, shift: int, band: int = BAND) -> list[tuple[int, int]]:
    """Longest common subsequence of two word sequences near one diagonal.

    Word i of the template is compared with words i + shift - band to
    i + shift + band of the text.  Returns the matched (template, text) positions in order.
    """
    width = 2 * band + 1
    at = np.arange(len(template))[:, None] + shift - band + np.arange(width)
    equal = (at >= 0) & (at < len(text))
    equal[equal] = (text[at.clip(0, len(text) - 1)] == template[:, None])[equal]
    best = np.zeros((len(template) + 1, width + 1), np.int32)
    for i in range(len(template)):
        # one template word further, the band has moved one text word on
        best[i + 1, :width] = np.maximum.accumulate(np.maximum(best[i, 1:], best[i, :width] + equal[i]))
        best[i + 1, width] = best[i + 1, width - 1]
    pairs, i, j = [], len(template) - 1, width - 1
    while i >= 0 and best[i + 1, j]:
        if j and best[i + 1, j - 1] == best[i + 1, j]:
            j -= 1
        elif equal[i, j] and best[i, j] + 1 == best[i + 1, j]:
            pairs.append((i, int(at[i, j])))
            i -= 1
        else:
            i, j = i - 1, min(j + 1, width - 1)
    return pairs[::-1]


class TemplateIndex:
    """Templates as word hashes, and an inverted index of their winnowed fingerprints."""

    def __init__(self, templates: list[tuple[str, str]]):
        words = words_of(pa.array([text for _, text in templates], pa.string()), NOT_ALPHANUMERIC)
        grams, first = shingles_of(words, GRAM_WORDS)
        self.names = [name for name, _ in templates]
        self.words = np.split(words.hash, words.first[1:-1])
        picked = [(grams[first[t] + p], t, p) for t in range(len(templates)) for p in winnow(grams[first[t]:first[t + 1]])]
        picked.sort()
        self.gram = np.array([g for g, _, _ in picked], np.uint64)
        self.template, self.place = (np.array([x[k] for x in picked], np.int64) for k in (1, 2))

    def candidates(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every place where a fingerprint occurs: gram position, template, position in the template."""
        lo, hi = np.searchsorted(self.gram, grams), np.searchsorted(self.gram, grams, "right")
        hit = np.flatnonzero(hi > lo)
        n = (hi - lo)[hit]
        entry = np.repeat(lo[hit] - np.cumsum(n) + n, n) + np.arange(n.sum())
        return np.repeat(hit, n), self.template[entry], self.place[entry]


def _closest(words: np.ndarray, text: np.ndarray, shift: int) -> tuple[int, int, int] | None:
    """Matched words, first and last word of the shortest stretch near one diagonal that matches most of a template."""
    pairs = align(words, text, shift)
    if not pairs:
        return None
    # read backwards from the earliest end, the alignment starts as late as it can
    end = pairs[-1][1]
    back = align(words[::-1], text[:end + 1][::-1], end - len(words) + 1 - shift)
    return len(pairs), end - back[-1][1], end


def _matches(index: TemplateIndex, text: np.ndarray, hits: np.ndarray, min_coverage: float) -> list[tuple]:
    """Licences in one text: (template, coverage, first word, last word), the fullest and closest match of each stretch.

    ``hits`` has a row (template, diagonal) for each fingerprint found.  Every
    diagonal is aligned, and again in the text before and behind what is taken,
    so notices that stand close together are all found.
    """
    found: list[tuple] = []

    def search(template: int, shift: int, lo: int, hi: int) -> None:
        words = index.words[template]
        lo, hi = max(lo, shift - BAND), min(hi, shift + len(words) + BAND)
        if hi - lo < min_coverage * len(words) or hi <= lo:
            return
        best = _closest(words, text[lo:hi], shift - lo)
        if best and best[0] >= min_coverage * len(words):
            matched, begin, end = best[0], lo + best[1], lo + best[2]
            heapq.heappush(found, (end - begin + 1 - 2 * matched, -matched / len(words), template, begin, end, shift, lo, hi))

    for template, shift in np.unique(hits, axis=0).tolist():
        search(template, shift, 0, len(text))
    kept: list[tuple] = []
    while found:
        _, coverage, template, begin, end, shift, lo, hi = heapq.heappop(found)
        at = bisect.bisect_right(kept, end, key=lambda m: m[2])
        if at and kept[at - 1][3] >= begin:
            begin, end = kept[at - 1][2:]
        else:
            kept.insert(at, (template, -coverage, begin, end))
        search(template, shift, lo, begin)
        search(template, shift, end + 1, hi)
    return kept


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] = LICENSE_TEMPLATES,
                  min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Licence wordings in ``docs`` (doc_id, text), one row for each stretch of text found.

    Returns ``doc_id, license, coverage, start, stop, matched``: the share of
    the template's words found in order, and where in the text, in characters.
    Case and punctuation don't matter, and a few words may be added, missing
    or changed.  Where several templates fit one stretch, the one with most
    matched words and fewest others between them is reported.  Texts without a licence, null and empty ones
    give no row; repeated rows each give theirs.
    """
    index = TemplateIndex(templates)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches):
            words = words_of(piece.column("text"), NOT_ALPHANUMERIC)
            grams, first = shingles_of(words, GRAM_WORDS)
            at, template, place = index.candidates(grams)
            text = np.searchsorted(first, at, "right") - 1
            rows: list[tuple] = []
            for t in np.unique(text):
                own = text == t
                hits = np.stack([template[own], at[own] - first[t] - place[own]], axis=1)
                lo, hi = words.first[t], words.first[t + 1]
                raw = piece.column("text")[int(t)].as_py().encode()
                for which, coverage, begin, end in _matches(index, words.hash[lo:hi], hits, min_coverage):
                    a, b = words.start[lo + begin] - words.offset[t], words.end[lo + end] - words.offset[t]
                    start, matched = len(raw[:a].decode()), raw[a:b].decode()
                    rows.append((int(t), index.names[which], coverage, start, start + len(matched), matched))
            if rows:
                which, *columns = zip(*rows)
                types = [pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.string()]
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id").take(pa.array(which)), *map(pa.array, columns, types)],
                    ["doc_id", "license", "coverage", "start", "stop", "matched"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {id_type}, license string, coverage double, start bigint, stop bigint, matched string")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence wording in the documents."""
    return scan_licenses(read_documents(spark, folder))


ship_by_value(sys.modules[__name__])
