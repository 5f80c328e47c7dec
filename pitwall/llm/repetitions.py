"""Periodic runs in texts: stretches of words that repeat themselves, found with string synchronising sets.

For every scale t = 1, 2, 4 ... a small set of positions is selected by the hashes of the t-word windows around
them, so two places with the same 2t words around are either both selected or both not. A run with a period from
3t up to 6t holds such a position and, one period further, its equal: pairs of selected positions with equal
contexts therefore propose the periods. Only stretches that already repeat with a period of at most t/3 have no
selected position. They are runs of smaller scales, and where two of them meet, their phases give the periods that
the pairs leave out. Every proposal is verified and extended to both sides on the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

from pitwall.llm.texts import text_slices

#: Fewest words of a reported run.
LEAST_WORDS = 12

RUNS = ArrayType(StructType().add("start", "long").add("length", "long").add("period", "long"))
_NONE = np.uint64(2**64 - 1)


def number_words(texts: list[list[bytes]]) -> np.ndarray:
    """A number for every word of all texts: equal for equal words of one text, never shared between texts."""
    numbers: list[int] = []
    used = 0
    for words in texts:
        own = {word: used + i for i, word in enumerate(dict.fromkeys(words))}
        numbers += map(own.__getitem__, words)
        used += len(own)
    return np.array(numbers, np.int64)


def window_names(numbers: np.ndarray) -> list[np.ndarray]:
    """For k = 0, 1 ...: a name for the window of 2**k words from each position, equal for equal windows.

    Windows that occur once are all named -1, and so is the position after the last word. Only windows that
    repeat are looked at again in the next, twice as long windows.
    """
    n = len(numbers)
    where, keys, names = np.arange(n), numbers, []
    while len(where):
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        repeated = counts[inverse] > 1
        where = where[repeated]
        level = np.full(n + 1, -1, np.int32)
        level[where] = inverse[repeated]
        following = level[np.minimum(where + (1 << len(names)), n)]
        names.append(level)
        where, following = where[following >= 0], following[following >= 0]
        keys = level[where].astype(np.int64) * n + following
    return names


def _ranges(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(i, value)`` for the values starts[i], starts[i] + 1 ... of each i, counts[i] of them."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, starts[owner] + np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]


def synchronising_positions(names: list[np.ndarray], k: int, periodic: np.ndarray) -> np.ndarray:
    """Positions whose t + 1 next windows of t = 2**k words have their smallest hash at the first or the last.

    Windows marked in ``periodic`` take no part. Positions whose 2t words occur once are left out, as they have no equal.
    """
    inside, anchors = np.flatnonzero(names[k] >= 0), np.flatnonzero(names[k + 1] >= 0)
    if not len(anchors):
        return anchors
    mixed = names[k][inside].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)  # one to one, so equal hashes are equal windows
    mixed ^= mixed >> np.uint64(32)
    mixed[periodic[inside]] = _NONE
    least = mixed
    for j in range(k):
        least = np.minimum(least[: -(1 << j)], least[1 << j:])
    # All t-word windows of a repeated 2t-word window repeat too, so they stand next to each other in ``inside``.
    first = np.searchsorted(inside, anchors)
    last = first + (1 << k)
    smallest = np.minimum(least[first], mixed[last])
    return anchors[(smallest != _NONE) & ((mixed[first] == smallest) | (mixed[last] == smallest))]


def _equal_contexts(positions: np.ndarray, context: np.ndarray, low: int, high: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(position, gap)`` for every two positions with equal context that are ``low`` to ``high`` - 1 words apart.

    Selected positions of equal context are more than a third of the scale apart, so each has few partners.
    """
    order = np.argsort(context, kind="stable")
    positions, context = positions[order], context[order]
    for lag in range(1, len(positions)):
        gap = positions[lag:] - positions[:-lag]
        near = (context[lag:] == context[:-lag]) & (gap < high)
        if not near.any():
            return
        near &= gap >= low
        yield positions[:-lag][near], gap[near]


def _meeting_regions(names: list[np.ndarray], k: int, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(position, period)`` proposed where two runs of one small period meet out of step."""
    t = 1 << k
    start, end, period = runs[:, (3 * runs[2] <= t) & (runs[1] - runs[0] >= 3 * t)]
    order = np.lexsort((start, period))
    start, end, period = start[order], end[order], period[order]
    meet = np.flatnonzero((period[1:] == period[:-1]) & (start[1:] <= end[:-1]))
    start1, end1, start2, end2, period = start[meet], end[meet], start[meet + 1], end[meet + 1], period[meet]
    # The last places of the first run that read like the start of the second: one of them at most.
    pair, place = _ranges(end1 - t - period + 1, period)
    same = names[k][place] == names[k][start2[pair]]
    pair, place = pair[same], place[same]
    step = period[pair]
    phase = (start2[pair] - place) % step
    most = np.minimum(6 * t - 1, np.minimum(end1 - start1, end2 - start2)[pair] + step)
    first = -((phase - 3 * t) // step)
    which, times = _ranges(first, np.maximum(0, (most - phase) // step - first + 1))
    gap = phase[which] + times * step[which]
    return np.maximum(start1[pair[which]], start2[pair[which]] - gap), gap


def _extended(names: list[np.ndarray], position: np.ndarray, gap: np.ndarray) -> np.ndarray:
    """``start, end, period`` of the longest stretches around the positions that keep the periods, twice as long at least."""
    n = len(names[0]) - 1
    right, left = position.copy(), position.copy()
    for k in reversed(range(len(names))):
        name = names[k]
        here = name[np.minimum(right, n)]
        right += np.where((here >= 0) & (here == name[np.minimum(right + gap, n)]), 1 << k, 0)
        before = np.where(left >= 1 << k, left - (1 << k), n)
        here = name[before]
        left -= np.where((here >= 0) & (here == name[np.minimum(before + gap, n)]), 1 << k, 0)
    return np.array([left, right + gap, gap])[:, right - left >= gap]


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """One column for each stretch, with its smallest period."""
    runs = runs[:, np.lexsort((runs[2], runs[1], runs[0]))]
    return runs[:, np.append(True, (runs[:2, 1:] != runs[:2, :-1]).any(axis=0))[: runs.shape[1]]]


def find_runs(numbers: np.ndarray) -> np.ndarray:
    """All maximal stretches that hold their smallest period twice at least: arrays of start, end (exclusive) and period."""
    n = len(numbers)
    names = window_names(numbers)
    if not names:
        return np.zeros((3, 0), np.int64)
    found = []
    for gap in (1, 2):
        equal = np.flatnonzero((names[0][:-gap] >= 0) & (names[0][:-gap] == names[0][gap:]))
        first = equal[np.diff(equal, prepend=-2) > 1]
        found.append(_extended(names, first, np.full(len(first), gap)))
    runs = _smallest_periods(np.concatenate(found, axis=1))
    for k in range(len(names) - 1):
        t = 1 << k
        covered = np.zeros(n + 2, np.int32)
        start, end, _ = runs[:, (3 * runs[2] <= t) & (runs[1] - runs[0] >= t)]
        np.add.at(covered, start, 1)
        np.add.at(covered, end - t + 1, -1)
        chosen = synchronising_positions(names, k, np.cumsum(covered) > 0)
        proposed = [_meeting_regions(names, k, runs), *_equal_contexts(chosen, names[k + 1][chosen], 3 * t, 6 * t)]
        position, gap = (np.concatenate(part) for part in zip(*proposed))
        if len(position):
            runs = _smallest_periods(np.concatenate([runs, _extended(names, position, gap)], axis=1))
    return runs


def runs_and_rest(texts: list[str], least_words: int = LEAST_WORDS) -> tuple[list[list[dict]], list[str]]:
    """For each text its runs of ``least_words`` words or more, and the text with each run cut to its first period."""
    words = [text.encode().split() for text in texts]
    ends = np.cumsum([len(w) for w in words])
    start, end, period = runs = find_runs(number_words(words))
    start, end, period = runs[:, end - start >= least_words]
    order = np.lexsort((period, start))
    start, end, period = start[order], end[order], period[order]
    owner = np.searchsorted(ends, start, side="right")
    dropped = np.zeros(ends[-1] + 1, np.int64)
    np.add.at(dropped, start + period, 1)
    np.add.at(dropped, end, -1)
    kept = np.cumsum(dropped) == 0
    found: list[list[dict]] = [[] for _ in texts]
    for text, a, b, p in zip(owner.tolist(), start.tolist(), end.tolist(), period.tolist()):
        first = int(ends[text]) - len(words[text])
        found[text].append({"start": a - first, "length": b - a, "period": p})
    rest = [b" ".join(compress(w, kept[e - len(w):e].tolist()) if runs else w).decode() for w, e, runs in zip(words, ends.tolist(), found)]
    return found, rest


def with_runs(docs: DataFrame, text: str = "text", keep: list[str] | None = None, least_words: int = LEAST_WORDS) -> DataFrame:
    """The ``keep`` columns of every document, its ``runs`` and its ``collapsed_text``.

    A run is a stretch of consecutive words (parted by ASCII white space) that repeats with a smallest period, holds
    that period twice and ``least_words`` words at least, and cannot be extended. ``runs`` is an array of start (word
    number from 0), length and period in words, by start, then period. ``collapsed_text`` has all words but those
    that a run holds after its first period, joined by one space. Null and empty texts have no run and an empty
    ``collapsed_text``. Every row gives one row, whatever its other columns; kept columns named ``runs`` or
    ``collapsed_text`` are replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("runs", "collapsed_text")]
    chosen = docs.select(*keep, docs[text].alias("_text"))
    schema = StructType(chosen.schema.fields[:-1]).add("runs", RUNS).add("collapsed_text", "string")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in batches:
            for part, texts in text_slices(batch, "_text"):
                found, rest = runs_and_rest(texts, least_words)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(found, kind), pa.array(rest, pa.string())], names=schema.names)

    return chosen.mapInArrow(run, schema)
