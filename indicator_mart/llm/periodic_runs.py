"""Finding stretches of a text that repeat one group of words over and over.

A run is a stretch of words with smallest period q (words q apart are equal)
that is at least twice as long as q and cannot be extended.  Runs are found
while a text grows.  Every block of 1, 2, 4, ... words that is complete becomes a
catcher: it compares itself with the windows that begin one of its periods
earlier.  A run of period q holds a whole block of the size that catches q, so it
cannot slip through.  What a catcher finds is a suffix comparison, which
each further word carries on until one differs; once it covers two periods it is
a new square, and later squares of that period only make the run longer.

Windows are compared by 64-bit names, built by doubling.  A text of n words
takes O(n log n) comparisons in numpy and memory in proportion to n.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from indicator_mart.llm.texts import id_and_text
from indicator_mart.session import ensure_importable

_MIX = np.uint64(0x9E3779B97F4A7C15)  # 2^64 over the golden ratio, a common hash multiplier
_AT_ONCE = 1 << 20  # comparisons held in memory together
_RUNS = "array<struct<start:bigint, length:bigint, period:bigint>>"
_ARROW_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


@lru_cache(maxsize=64)
def caught_periods(block: int, min_length: int) -> np.ndarray:
    """The periods that blocks of this size catch: runs of theirs hold such a block, and no larger one for sure."""
    periods = np.arange(1, 4 * block - 1)
    repeated = np.maximum(min_length, 2 * periods) - periods  # words of the shortest run that equal the word a period earlier
    return periods[(repeated >= 2 * block - 1) & (repeated < 4 * block - 1)]


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many first elements of two arrays of one length are equal."""
    at, step = 0, 16
    while at < len(a):
        differ = a[at : at + step] != b[at : at + step]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, step * 4
    return len(a)


class RunCatcher:
    """Runs of a growing sequence of 64-bit words, of at least ``min_length`` words and two periods."""

    def __init__(self, min_length: int = 12):
        self.min_length = min_length
        self.words = np.empty(0, np.uint64)
        self._going: dict[int, int] = {}  # period -> start of the stretch with it that reaches the last word
        self._ended: dict[tuple[int, int], int] = {}  # (start, end) of a run -> its smallest period

    def _is_run(self, start: int, end: int, period: int) -> bool:
        return end - start >= max(self.min_length, 2 * period)

    def _note(self, start: int, end: int, period: int) -> None:
        if end == len(self.words):
            self._going[period] = start
        elif self._is_run(start, end, period):
            self._ended[start, end] = min(period, self._ended.get((start, end), period))

    def runs(self) -> list[tuple[int, int, int]]:
        """(start, length, period) of every run so far, by start and period."""
        found = dict(self._ended)
        end = len(self.words)
        for period, start in self._going.items():
            if self._is_run(start, end, period):
                found[start, end] = min(period, found.get((start, end), period))
        return sorted((start, end - start, period) for (start, end), period in found.items())

    def append(self, words: np.ndarray) -> list[tuple[int, int]]:
        """Take the next words; returns (start, period) of the squares that they complete and that no run has yet.

        Any cut of a text into pieces gives the same runs; long pieces are faster.
        """
        before, old = len(self.words), {(start, period) for start, _, period in self.runs()}
        self.words = np.concatenate((self.words, words))
        going, self._going = self._going, {}
        for period, start in going.items():
            more = _agreement(self.words[before:], self.words[before - period : len(self.words) - period])
            self._note(start, before + more, period)
        self._catch(before)
        return [(start, period) for start, _, period in self.runs() if (start, period) not in old]

    def _catch(self, before: int) -> None:
        """Let every block that the words from ``before`` on complete look for itself at its periods."""
        now, blocks, block = len(self.words), [], 1
        while 3 * block - 1 <= now or block <= self.min_length // 2:
            if now // block > before // block and len(caught_periods(block, self.min_length)):
                blocks.append(block)
            block *= 2
        if not blocks:
            return
        first = max(0, before // blocks[-1] * blocks[-1] - 4 * blocks[-1])
        names, size = self.words[first:], 1
        for block in blocks:
            while size < block:
                ahead = names[size:]
                names = (names[: len(ahead)] ^ (ahead >> np.uint64(29))) * _MIX + ahead
                names ^= names >> np.uint64(32)
                size *= 2
            if len(np.unique(names)) == len(names):
                return  # no window of this size occurs twice, so no longer one does
            periods = caught_periods(block, self.min_length)
            starts = np.arange(before // block * block, now - block + 1, block)
            starts = starts[starts >= periods[0]]
            inside = self._run_starts(starts, block)
            rows = max(1, _AT_ONCE // len(periods))
            finds = []
            for i in range(0, len(starts), rows):
                some = starts[i : i + rows, None]
                earlier = some - periods
                same = names.take(earlier - first, mode="clip") == names[some - first]
                # inside a run of a period up to the block's size, longer periods are only multiples of the smallest
                new = (earlier < inside[i : i + rows, None]) | (periods <= block)
                at, which = np.nonzero(same & (earlier >= 0) & new)
                finds.append((periods[which], starts[i + at]))
            self._follow(*map(np.concatenate, zip(*finds)), block) if finds else None

    def _run_starts(self, starts: np.ndarray, block: int) -> np.ndarray:
        """For each block the first word of the longest known run around it whose period fits in the block."""
        inside = np.full(len(starts), len(self.words))
        if len(starts):
            for start, length, period in self.runs():
                if period <= block <= length:
                    a, b = np.searchsorted(starts, (start, start + length - block + 1))
                    np.minimum(inside[a:b], start, out=inside[a:b])
        return inside

    def _follow(self, periods: np.ndarray, starts: np.ndarray, block: int) -> None:
        """Carry comparisons on from the blocks found at these periods, once for each stretch."""
        order = np.lexsort((starts, periods))
        periods, starts = periods[order], starts[order]
        words, i = self.words, 0
        while i < len(starts):
            period, at = int(periods[i]), int(starts[i])
            if self._going.get(period, at) < at - period:  # part of a stretch that is known
                end = len(words)
            else:
                end = at + block + _agreement(words[at + block :], words[at + block - period : len(words) - period])
                back = _agreement(words[period:at][::-1], words[: at - period][::-1])
                self._note(at - period - back, end, period)
            i += 1
            if i < len(starts) and periods[i] == period and starts[i] + block <= end:
                same_period = np.searchsorted(periods, period, "right")
                i += int(np.searchsorted(starts[i:same_period], end - block, "right"))


def collapse_runs(
    docs: DataFrame, min_length: int = 12, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: doc_id, n_words, runs (start, length and period in words) and collapsed.

    Words are what ASCII white space separates.  ``collapsed`` is the text with only
    the first period of each run left, its words joined by one space.  Runs
    come by start, then period.  A NULL or empty text has no words, no runs and an
    empty ``collapsed``; rows with the same key or text are treated each on
    its own; an empty table gives no rows.
    """
    ensure_importable(docs.sparkSession)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found, texts = [], [], []
            for body in batch.column("text").cast(pa.binary()).to_pylist():
                words = (body or b"").split()
                runs = []
                if len(words) >= min_length:
                    catcher = RunCatcher(min_length)
                    catcher.append(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64))
                    runs = catcher.runs()
                    dropped = np.zeros(len(words) + 1, np.int64)
                    for start, length, period in runs:
                        dropped[start + period] += 1
                        dropped[start + length] -= 1
                    if runs:
                        words = [words[i] for i in np.flatnonzero(dropped[:-1].cumsum() == 0)]
                    counts.append(len(dropped) - 1)
                else:
                    counts.append(len(words))
                found.append([{"start": s, "length": n, "period": q} for s, n, q in runs])
                texts.append(b" ".join(words))
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(found, _ARROW_RUNS), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])

    rows = id_and_text(docs, key, text)
    key_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(find, f"doc_id {key_type}, n_words bigint, runs {_RUNS}, collapsed string")
