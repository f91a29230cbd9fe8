"""Benchmark passages in documents, found by winnowing.

Texts are cut into words.  Of every ``window`` consecutive k-gram hashes the
smallest is kept as a fingerprint, in documents and benchmark items alike, so
any run of ``k + window - 1`` shared words leaves at least one fingerprint in
both.  Equal fingerprints are joined and each hit is extended word by word to
the longest shared run; runs of ``span`` words or more count.

The benchmark is indexed in blocks of bounded size.  Each block goes to all
tasks, which join it with the documents where these lie: documents are never
shuffled, and a passage that a third of them share overloads no task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from changelake.llm.text import words

SPAN = 13
GRAM = 9
#: Characters of benchmark text that one block's index may hold.
BLOCK_CHARS = 20_000_000

HITS = "n_words bigint, spans array<struct<start:bigint,stop:bigint>>, items array<string>"

_STEP = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.uint64(2**64 - 1)


def gram_hashes(codes: np.ndarray, values: np.ndarray, k: int) -> np.ndarray:
    """A hash of every run of k words; runs with an unknown word (code 0) get the largest value."""
    n = len(codes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    v, out = values[codes], np.zeros(n, np.uint64)
    for j in range(k):
        out = out * _STEP + v[j:j + n]
    unknown = np.concatenate([[0], np.cumsum(codes == 0)])
    out[unknown[k:] != unknown[:-k]] = _NONE
    return out


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions that hold the smallest hash of some window of consecutive hashes."""
    n = len(hashes) - window + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    least = hashes[:n].copy()
    for j in range(1, window):
        np.minimum(least, hashes[j:j + n], out=least)
    kept = np.zeros(len(hashes), bool)
    for j in range(window):
        kept[j:j + n] |= hashes[j:j + n] == least
    return np.flatnonzero(kept & (hashes != _NONE))


class BenchmarkIndex:
    """Fingerprints of benchmark items.  An item shorter than ``span`` words must occur as a whole."""

    def __init__(self, items: list[tuple[str | None, str | None]], span: int = SPAN, gram: int = GRAM):
        import xxhash

        names = defaultdict(set)
        for item_id, text in items:
            if found := words(text):
                names[tuple(found)] |= set() if item_id is None else {item_id}
        self.names = [sorted(x) for x in names.values()]
        self.codes: dict[bytes, int] = {}
        for item in names:
            for w in item:
                self.codes.setdefault(w, len(self.codes) + 1)
        self.values = np.array([0, *(xxhash.xxh64_intdigest(w) for w in self.codes)], np.uint64)
        self.items = [np.array([self.codes[w] for w in item]) for item in names]
        # Items are grouped by the run they need, so that the windows fit that run.
        self.groups = []
        for need in sorted({min(span, len(x)) for x in self.items}):
            k, places = min(gram, need), defaultdict(list)
            for i, item in enumerate(self.items):
                if min(span, len(item)) == need:
                    hashes = gram_hashes(item, self.values, k)
                    for p in winnow(hashes, need - k + 1).tolist():
                        places[int(hashes[p])].append((i, p))
            self.groups.append((need, k, np.array(sorted(places), np.uint64), places))

    def hits(self, found: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Longest shared runs as (start, stop) word positions, and the ids of the items they lie in."""
        get = self.codes.get
        codes = np.fromiter((get(w, 0) for w in found), np.int64, len(found))
        spans, items = [], set()
        for need, k, known, places in self.groups:
            hashes = gram_hashes(codes, self.values, k)
            if not len(hashes) or hashes.min() == _NONE:
                continue
            kept = winnow(hashes, need - k + 1)
            at = np.minimum(np.searchsorted(known, hashes[kept]), len(known) - 1)
            done: dict[tuple[int, int], int] = {}  # per item and alignment: where the last run ended
            for p in kept[known[at] == hashes[kept]].tolist():
                for i, q in places[int(hashes[p])]:
                    if done.get((i, p - q), 0) > p:
                        continue
                    start, stop = self._extend(codes, self.items[i], p, q)
                    done[i, p - q] = max(stop, p + 1)
                    if stop - start >= need:
                        spans.append((start, stop))
                        items.update(self.names[i])
        return spans, items

    @staticmethod
    def _extend(codes: np.ndarray, item: np.ndarray, p: int, q: int) -> tuple[int, int]:
        """The longest run around document word p that equals the item around its word q."""
        back = min(p, q)
        same = codes[p - back:p + len(item) - q] == item[q - back:q - back + len(codes) - p + back]
        if not same[back]:
            return p, p
        differ = np.flatnonzero(~same)
        i = int(np.searchsorted(differ, back))
        start = int(differ[i - 1]) + 1 if i else 0
        stop = int(differ[i]) if i < len(differ) else len(same)
        return p - back + start, p - back + stop


def merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of word ranges as disjoint ranges in ascending order."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def _blocks(items: DataFrame, item_id: str, text: str, block_chars: int) -> Iterator[list[tuple[str | None, str | None]]]:
    """The benchmark in blocks of about ``block_chars`` characters, by a hash of the text."""
    rows = items.select(F.col(item_id).cast("string").alias("i"), F.col(text).alias("t")).where("t is not null").distinct()
    blocks = 1 + (rows.agg(F.sum(F.length("t"))).first()[0] or 0) // block_chars
    for b in range(blocks):
        yield [tuple(r) for r in rows.where(F.pmod(F.xxhash64("t"), F.lit(blocks)) == b).collect()]


def _finder(index, column: Column, earlier: Column | None) -> Column:
    """Hits of one block, joined with those of earlier blocks."""
    def rows(texts, before):
        for text, old in zip(texts, before):
            found = words(text)
            spans, items = index.value.hits(found)
            if old is not None:
                spans, items = spans + [tuple(s.values()) for s in old["spans"]], items | set(old["items"])
            yield len(found), [{"start": a, "stop": b} for a, b in merge(spans)], sorted(items)

    names = ["n_words", "spans", "items"]
    if earlier is None:
        @pandas_udf(HITS)
        def find(text: pd.Series) -> pd.DataFrame:
            return pd.DataFrame(list(rows(text, [None] * len(text))), columns=names)

        return find.asNondeterministic()(column)

    @pandas_udf(HITS)
    def add(text: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(list(rows(text, before.to_dict("records"))), columns=names)

    return add.asNondeterministic()(column, earlier)


def with_hits(docs: DataFrame, items: DataFrame, name: str, text: str = "text", item_id: str = "item_id",
              item_text: str = "text", span: int = SPAN, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with a column ``name``: the words of each text, its word ranges that occur in the benchmark, and
    the ids (as text) of the items they come from.

    A null or wordless text has no words and no hit.  Items without words match nothing; an item whose id is
    null still marks words but is not listed.  With several benchmark blocks, the rows are checkpointed between
    the passes."""
    spark, earlier = docs.sparkSession, None
    for block in _blocks(items, item_id, item_text, block_chars):
        index = spark.sparkContext.broadcast(BenchmarkIndex(block, span))
        if earlier is not None:
            docs = docs.checkpoint()
            earlier = F.col(name)
        docs = docs.withColumn(name, _finder(index, F.col(text), earlier))
        earlier = F.col(name)
    return docs


def hit_words(hits: Column) -> Column:
    """Number of words inside the ranges."""
    return F.aggregate(hits["spans"], F.lit(0).cast("bigint"), lambda n, s: n + s["stop"] - s["start"])


def contaminated(hits: Column) -> Column:
    """True where a hit covers at least a twentieth of the text's words."""
    return (hit_words(hits) > 0) & (20 * hit_words(hits) >= hits["n_words"])
