"""Passages that documents share: word for word, WINDOW words or longer, wherever they stand.

Suffix trees find them: suffixes that run on alike for long meet in a deep inner
node.  One tree over a whole corpus fits nowhere, so suffixes are dealt into groups
by how they begin, with longer beginnings where a group would grow too large, and
every group gets a small tree of its own, built from its sorted suffixes.

Few suffixes are needed.  Of the five-word beginnings inside a window, the one with
the smallest hash is the window's anchor.  Equal windows have equal anchors, so only
suffixes at anchors are sorted, and only those whose beginning occurs in another
text at all.  Each brings along the words before it: a second tree, over these in
reverse order, extends a repeat to the left.

Copies of whole texts are told apart first, by digest, and only the first is compared.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.window import Window

#: Shortest passage, in words, and words of a suffix's beginning.
WINDOW, BEGINNING = 13, 5
#: Windows that may share an anchor.
_SPREAD = WINDOW - BEGINNING + 1
#: Suffixes with one beginning that are sorted together; beyond it the beginning grows to the whole window.
GROUP = 10_000
#: Texts looked at to find beginnings in one of COMMON texts.  This plans the groups; results do not depend on it.
PLANNED, COMMON = 20_000, 200

SUFFIXES = "beginning bigint, doc bigint, place bigint, words string"
RESULT = "struct<n_words: bigint, shared: array<struct<start: bigint, length: bigint>>, kept: string>"


class _Codes(dict):
    """A 64-bit number for every word, the same in all tasks."""

    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh64_intdigest

        if len(self) > 500_000:
            self.clear()
        self[word] = code = xxh64_intdigest(word)
        return code

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def _hashes(codes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every n consecutive words."""
    h = np.zeros(max(0, len(codes) - n + 1), np.uint64)
    for i in range(n if len(h) else 0):
        h = (h ^ codes[i:i + len(h)]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(32)
    return h


def anchors(beginnings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchors of a text's windows and the first window of each; a window's anchor is the same in every text."""
    if len(beginnings) < _SPREAD:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = np.lib.stride_tricks.sliding_window_view(beginnings, _SPREAD)
    at = inside.argmin(axis=1) + np.arange(len(inside))
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    return at[first], first


def _words(text: str | None) -> list[bytes]:
    return text.encode().split() if text else []


def _tag(digest: bytes) -> int:
    """Some bits of a text, to tell texts of one id apart."""
    return zlib.crc32(digest) >> 10


def _anchor_rows(common: np.ndarray):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = _Codes()
        for batch in batches:
            found, at, sizes = [], [], []
            for text in batch["text"]:
                beginnings = _hashes(codes.of(_words(text)), BEGINNING)
                a, _ = anchors(beginnings)
                a = a[~np.isin(beginnings[a], common)]
                found.append(beginnings[a])
                at.append(a)
                sizes.append(len(a))
            if sum(sizes):
                yield pd.DataFrame({"beginning": np.concatenate(found).view(np.int64), "doc": np.repeat(batch["doc"].to_numpy(), sizes), "at": np.concatenate(at)})

    return run


def _suffix_rows(common: np.ndarray):
    """Suffixes that may continue alike elsewhere.  ``place`` holds the text's tag, the first window, its number
    of words before the suffix and the number of windows."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes, seen = _Codes(), {}
        for batch in batches:
            rows = []
            for doc, text, digest, wanted in zip(batch["doc"].tolist(), batch["text"], batch["digest"], batch["wanted"]):
                words, tag = _words(text), _tag(digest) << 41
                code = codes.of(words)
                beginnings = _hashes(code, BEGINNING)
                at, first = anchors(beginnings)
                wanted = np.zeros(0, np.int64) if wanted is None else np.asarray(wanted)
                large = np.isin(beginnings[at], common) | np.isin(at, wanted[wanted % 2 == 1] // 2)
                small = np.isin(at, wanted[wanted % 2 == 0] // 2) & ~large
                stop, whole = np.append(first[1:], len(words) - WINDOW + 1), None
                for i in np.flatnonzero(small).tolist():
                    a, s, e = int(at[i]), int(first[i]), int(stop[i])
                    rows.append((int(beginnings[a]), doc, tag | s << 10 | a - s << 5 | e - s, b" ".join(words[s:e + WINDOW - 1])))
                for i in np.flatnonzero(large).tolist():
                    whole = _hashes(code, WINDOW) if whole is None else whole
                    for s in range(int(first[i]), int(stop[i])):
                        body, h = b" ".join(words[s:s + WINDOW]), int(whole[s])
                        if seen.setdefault(body, doc) < doc:  # found here already: no tree needs to look at it
                            body, h = b"", zlib.crc32(b"%d %d" % (doc, s))
                        rows.append((h, doc, tag | s << 10 | 1, body))
                if len(seen) > 200_000:
                    seen = {}
            if rows:
                h, doc, place, body = zip(*rows)
                yield pd.DataFrame({"beginning": np.array(h, np.uint64).view(np.int64), "doc": np.array(doc, np.int64),
                                    "place": np.array(place, np.int64), "words": [b.decode() for b in body]})

    return run


def _nodes(contents: np.ndarray) -> np.ndarray:
    """The tree of sorted rows: for each depth and row, the number of its node."""
    order = np.lexsort(contents.T[::-1])
    alike = np.cumprod(contents[order[1:]] == contents[order[:-1]], axis=1).sum(axis=1)
    nodes = np.zeros((contents.shape[1] + 1, len(contents)), np.int64)
    for depth in range(contents.shape[1] + 1):
        nodes[depth, order[1:]] = np.cumsum(alike < depth)
    return nodes


def repeats(doc: np.ndarray, before: np.ndarray, windows: np.ndarray, words: list[str]) -> np.ndarray:
    """Which windows of each suffix also occur in a document with a smaller id, as bits.

    Rows are suffixes in ascending order of document; ``words`` are those of all their windows, of which
    ``before`` precede the suffix."""
    known: dict[str, int] = {}
    codes = np.fromiter((known.setdefault(w, len(known)) for w in " ".join(words).split(" ")), np.int64)
    size = windows + WINDOW - 1
    start = np.cumsum(size) - size

    def beside(step: int, count: int, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        at = before[:, None] + (np.arange(count) if step > 0 else -1 - np.arange(count))
        inside = (at >= least[:, None]) & (at < most[:, None])
        return np.where(inside, codes[np.where(inside, at + start[:, None], 0)], -1)

    right = _nodes(beside(1, WINDOW, before, size))
    left = _nodes(beside(-1, _SPREAD - 1, np.zeros_like(before), before))
    row = np.repeat(np.arange(len(doc)), windows)
    window = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    back = before[row] - window  # words of the window before the suffix
    passage = (back << 58) | (right[WINDOW - back, row] << 29) | left[back, row]
    _, first, same = np.unique(passage, return_index=True, return_inverse=True)
    again = doc[row[first[same]]] < doc[row]
    return np.bincount(row[again], 2.0 ** window[again], len(doc)).astype(np.int64)


def _marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Tag, first window and bits of the windows found elsewhere.  Suffixes come by beginning, then document."""
    held = None
    for batch in batches:
        at_once = batch["words"] == ""
        done = batch[at_once]
        done = pd.DataFrame({"doc": done["doc"], "mark": done["place"] | 1})
        batch = batch[~at_once].assign(old=False)
        if held is not None:
            batch = pd.concat([held, batch], ignore_index=True)
        if len(batch):
            place = batch["place"].to_numpy()
            found = repeats(batch["doc"].to_numpy(), place >> 5 & 31, place & 31, batch["words"].tolist())
            new = (found > 0) & ~batch["old"].to_numpy()
            done = pd.concat([done, pd.DataFrame({"doc": batch["doc"][new], "mark": place[new] >> 10 << 10 | found[new]})])
            # The last group may go on; of equal suffixes the first will do.
            held = batch[batch["beginning"] == batch["beginning"].iloc[-1]].drop_duplicates("words").assign(old=True)
        yield done


def _without_shared():
    @arrow_udf(RESULT)
    def compute(text: pa.Array, digest: pa.Array, copy: pa.Array, marks: pa.Array) -> pa.Array:
        n_words, sizes, spans, kept = [], [0], [np.zeros((0, 2), np.int64)], []
        for value, own, is_copy, found in zip(text, digest, copy, marks):
            words = _words(value.as_py())
            if is_copy.as_py() and len(words) >= WINDOW:
                shared = np.array([(0, len(words))])
            elif found.is_valid and len(words) >= WINDOW:
                found = found.values.to_numpy()
                found = found[found >> 41 == _tag(own.as_py())]
                depth = np.zeros(len(words) + 1, np.int64)
                for i in range(_SPREAD):
                    at = (found[found >> i & 1 == 1] >> 10 & 0x7FFFFFFF) + i
                    np.add.at(depth, at, 1)
                    np.add.at(depth, at + WINDOW, -1)
                edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(depth[:-1]) > 0, [0]])))
                shared = np.stack([edges[::2], edges[1::2] - edges[::2]], axis=1)
            else:
                shared = spans[0]
            n_words.append(len(words))
            spans.append(shared)
            sizes.append(sizes[-1] + len(shared))
            if len(shared):
                keep = np.ones(len(words), bool)
                for start, length in shared.tolist():
                    keep[start:start + length] = False
                words = [words[i] for i in np.flatnonzero(keep).tolist()]
            kept.append(b" ".join(words))
        columns = np.concatenate(spans)
        shared = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(np.ascontiguousarray(columns[:, i])) for i in range(2)], ["start", "length"]))
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), shared, pa.array(kept, pa.binary()).cast(pa.string())], ["n_words", "shared", "kept"])

    return compute


def _common_beginnings(docs: DataFrame) -> np.ndarray:
    """Beginnings so frequent that one task should not get all their suffixes; at most a few thousand."""
    part = max(1, docs.count() // PLANNED)
    some = docs.where(F.pmod(F.xxhash64("doc"), F.lit(part)) == 0).select("doc", "text")
    rows = some.mapInPandas(_anchor_rows(np.zeros(0, np.uint64)), "beginning bigint, doc bigint, at bigint").select("beginning", "doc").distinct()
    found = rows.groupBy("beginning").count().where(F.col("count") > PLANNED // COMMON).select("beginning").collect()
    return np.sort(np.array([r.beginning for r in found], np.int64).view(np.uint64))


def remove_shared(docs: DataFrame, key: str = "doc_id", text: str = "text", group: int = GROUP) -> DataFrame:
    """Remove every passage of WINDOW words or more that a document with a smaller id has too.

    Returns per row ``doc_id``, ``n_words``, ``shared`` (start and length of each removed stretch) and ``kept`` (the
    other words, joined by single spaces).  Documents are compared as given, not as others leave them.  Words
    are split at ASCII white space.  A null text has no words.  Rows without an id are left out; repeated rows,
    and different texts with one id, do not count as each other's copies."""
    docs = docs.select(F.col(key).cast("bigint").alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text")).where("doc is not null")
    common = _common_beginnings(docs)
    digest = F.coalesce(F.unhex(F.md5(F.col("text").cast("binary"))), F.lit(b""))  # never null, so all plans below filter alike
    ids = docs.select("doc", digest.alias("digest"))
    first = ids.groupBy("digest").agg(F.min("doc").alias("first"))
    copies = ids.join(first, "digest").groupBy("doc").agg(F.collect_set(F.when(F.col("first") < F.col("doc"), F.col("digest"))).alias("copies"))
    # All that follows joins by document, so this shuffle of the texts is the only one.
    texts = docs.withColumn("digest", digest).join(copies, "doc").select("doc", "text", "digest", F.array_contains("copies", F.col("digest")).alias("copy"))
    originals = texts.where(~F.col("copy"))

    same = Window.partitionBy("beginning")
    wanted = (originals.select("doc", "text").mapInPandas(_anchor_rows(common), "beginning bigint, doc bigint, at bigint")
              .select("doc", "at", F.min("doc").over(same).alias("low"), F.max("doc").over(same).alias("high"), F.count("*").over(same).alias("n"))
              .where("low < high").groupBy("doc").agg(F.collect_list(F.col("at") * 2 + (F.col("n") > group).cast("int")).alias("wanted")))
    suffixes = originals.join(wanted, "doc", "left").select("doc", "text", "digest", "wanted").mapInPandas(_suffix_rows(common), SUFFIXES)
    marks = (suffixes.repartition("beginning").sortWithinPartitions("beginning", "doc").mapInPandas(_marks, "doc bigint, mark bigint")
             .groupBy("doc").agg(F.collect_list("mark").alias("marks")))
    found = texts.join(marks, "doc", "left").select("doc", _without_shared()("text", "digest", "copy", "marks").alias("r"))
    return found.select(F.col("doc").alias("doc_id"), "r.n_words", "r.shared", "r.kept")
