"""Periodic runs of words in texts: passages that repeat themselves over and over.

A run is a stretch of words in which every word equals the one a period before
it, for at least two periods and ``MIN_WORDS`` words, and which no neighbouring
word continues.  Every word of a run occurs in it twice or more.  So a text is
split at words that occur only once, the pieces are split again at words that
occur once within their piece, and so on until nothing changes.  Most texts
vanish; each piece that survives is scanned lag by lag.

A scan compares six words at a time with the six one lag later, at spots so far
apart that no run can slip between them, and measures a run only where they agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf

MIN_WORDS = 12
#: Words compared at once.  A run agrees with itself one lag later for at least half of MIN_WORDS words.
PROBE = MIN_WORDS // 2
#: Rounds of splitting.  Texts settle in a few; one built to lose a word a round is scanned in a larger piece, with the same result.
ROUNDS = 200

RESULT = "struct<n_words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def segments(codes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pieces (start, stop) of at least MIN_WORDS words in which every word occurs twice or more."""
    order = np.argsort(codes, kind="stable")
    same = codes[order[1:]] == codes[order[:-1]]
    before, after = np.full(len(codes), -1), np.full(len(codes), len(codes))
    before[order[1:][same]], after[order[:-1][same]] = order[:-1][same], order[1:][same]
    starts, stops = np.array([0]), np.array([len(codes)])
    for _ in range(ROUNDS):
        long = stops - starts >= MIN_WORDS
        starts, stops = starts[long], stops[long]
        if not len(starts):
            return
        sizes = stops - starts
        piece = np.repeat(np.arange(len(starts)), sizes)
        at = np.arange(len(piece)) + (starts - np.cumsum(sizes) + sizes)[piece]
        rare = (before[at] < starts[piece]) & (after[at] >= stops[piece])
        split = np.zeros(len(starts), bool)
        split[piece[rare]] = True
        yield from zip(starts[~split].tolist(), stops[~split].tolist())
        cuts = at[rare]
        starts, stops = np.sort(np.concatenate([starts[split], cuts + 1])), np.sort(np.concatenate([stops[split], cuts]))
    yield from zip(starts.tolist(), stops.tolist())


def _reach(a: np.ndarray, b: np.ndarray) -> int:
    """Number of equal elements at the start of two arrays."""
    n, step, done = min(len(a), len(b)), 64, 0
    while done < n:
        differ = a[done:min(n, done + step)] != b[done:min(n, done + step)]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, 2 * step
    return n


def scan(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs (start, length, period) of one piece, by trying every lag."""
    n = len(codes)
    if n < MIN_WORDS:
        return []
    mixed = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    probe = np.zeros(n - PROBE + 1, np.uint64)
    for i in range(PROBE):
        probe = probe * np.uint64(0xD1342543DE82EF95) + (mixed[i:n - PROBE + 1 + i] ^ (mixed[i:n - PROBE + 1 + i] >> np.uint64(32)))
    runs: dict[tuple[int, int], int] = {}
    period, end = np.ones(n, np.int64), np.zeros(n, np.int64)  # of a run known at each word
    for lag in range(1, n // 2 + 1):
        step = max(lag, MIN_WORDS - lag) - PROBE + 1
        here, there = probe[:-lag:step], probe[lag::step]
        spots = np.flatnonzero(here == there) * step if lag < len(probe) else ()
        if not len(spots):
            continue
        # Within a known run every multiple of its period agrees; that is no new run.
        spots = spots[(lag % period[spots] != 0) | (spots + lag >= end[spots])]
        done = -1
        for spot in spots.tolist():
            if spot < done:
                continue
            ahead = _reach(codes[spot:], codes[spot + lag:])
            behind = _reach(codes[:spot][::-1], codes[:spot + lag][::-1])
            start, done = spot - behind, spot + ahead
            length = ahead + behind + lag
            if length >= max(MIN_WORDS, 2 * lag) and (start, length) not in runs:
                runs[start, length] = lag
                period[start:start + length], end[start:start + length] = lag, start + length
    return [(start, length, lag) for (start, length), lag in runs.items()]


def find_runs(words: list) -> list[tuple[int, int, int]]:
    """All runs of a list of words as (start, length, period), by start, then period."""
    if len(words) < MIN_WORDS:
        return []
    known: dict = {}
    codes = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    if len(known) == len(words):
        return []
    found = [(start + s, length, period) for start, stop in segments(codes) for s, length, period in scan(codes[start:stop])]
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single spaces, with only the first period of every run kept."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(keep).tolist()]
    return b" ".join(words)


def periodic_runs():
    """Column function: a text's number of words, its runs, and the text with every run cut to one period.

    Words are split at ASCII white space.  A null text has no words; its collapsed text is empty."""
    @arrow_udf(RESULT)
    def compute(text: pa.Array) -> pa.Array:
        n_words, sizes, found, collapsed = [], [0], [], []
        for value in text:
            words = (value.as_py() or "").encode().split()
            runs = find_runs(words)
            n_words.append(len(words))
            found.extend(runs)
            sizes.append(len(found))
            collapsed.append(collapse(words, runs))
        columns = np.array(found, np.int64).reshape(-1, 3)
        runs = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(columns[:, i]) for i in range(3)], ["start", "length", "period"]))
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), runs, pa.array(collapsed, pa.binary()).cast(pa.string())],
                                          ["n_words", "runs", "collapsed"])

    return compute
