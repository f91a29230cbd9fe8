"""Documents scored by the difference of two language models' cross-entropy.

A target model learns from the documents one wants more of, a background model
from all documents.  Both are bigram models over every word of the corpus with
the same smoothing, so their losses per token are comparable.  A document whose
target loss is low against its background loss resembles the target.

No task holds a whole model.  Documents are dealt into groups of bounded size.
A group sends its counts of distinct words and bigrams to buckets of keys, each
bucket adds up what all groups sent, and every group gets back the totals of its
own keys, in the order it sent them.  A frequent word is thus one number per
group, and its rows meet in no single task.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.llm.text import words

#: Weight of the single-word probability in a bigram's, in observations.
SMOOTHING = 50.0
#: Bytes of text in one group of documents, and the fewest groups and buckets.
GROUP_BYTES, LEAST_GROUPS = 8 << 20, 64

SCORES = "doc_id bigint, n_tokens bigint, target_loss double, background_loss double, score double"
_COUNTS = "group bigint, bucket bigint, n bigint, keys binary, target binary, background binary"
_TOTALS = ("group bigint, bucket bigint, n bigint, target binary, background binary, "
           "vocabulary bigint, target_words bigint, background_words bigint")

# Keys are 64-bit hashes: odd for words, even for bigrams and for the start of a text.
_START, _MIX, _ODD = np.uint64(0x5851F42D4C957F2C), np.uint64(0x9E3779B97F4A7C15), np.uint64(1)


def _pack(values: np.ndarray) -> bytes:
    """Integers in the fewest bytes that hold the largest; all first bytes, then all second ones, which compresses well."""
    narrow = values.astype(np.min_scalar_type(values.max())) if len(values) else values
    return narrow.view(np.uint8).reshape(len(values), narrow.itemsize).T.tobytes()


def _unpack(data: bytes, n: int) -> np.ndarray:
    if not n:
        return np.zeros(0, np.uint64)
    size = len(data) // n
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, n).T).view(f"u{size}").ravel().astype(np.uint64)


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that sorts values, where each distinct one starts in it, and the place of each value among the distinct ones."""
    order = np.argsort(values)
    ordered = values[order]
    new = np.ones(len(values), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    place = np.empty(len(values), np.int64)
    place[order] = np.cumsum(new) - 1
    return order, np.flatnonzero(new), place


def _sums(values: np.ndarray, order: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values[order], starts) if len(starts) else np.zeros(0, np.int64)


class _Group:
    """The words and bigrams of some texts: distinct keys in ascending order, and the place of each token's among them."""

    def __init__(self, texts: pd.Series):
        hashes, lengths = [np.zeros(0, np.uint64)], []
        for i in range(0, len(texts), 256):
            found = [words(t) for t in texts.iloc[i:i + 256]]
            lengths += map(len, found)
            if n := sum(map(len, found)):
                hashes.append(pd.util.hash_array(np.fromiter(chain.from_iterable(found), object, n), categorize=False))
        self.lengths = np.array(lengths, np.int64)
        word = np.concatenate(hashes) | _ODD
        self.n = len(word)
        self.doc = np.repeat(np.arange(len(lengths)), self.lengths)
        self.first = (np.cumsum(self.lengths) - self.lengths)[self.lengths > 0]
        before = np.roll(word, 1)
        before[self.first] = _START
        keys = np.concatenate([word, (before * _MIX + word) & ~_ODD, np.full(len(self.first), _START)])
        self.order, self.starts, self.place = _runs(keys)
        self.keys = keys[self.order[self.starts]]

    def counts(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of each key: its count in the chosen texts, and in all."""
        by_token = chosen[self.doc].astype(np.int64)
        weights = np.concatenate([by_token, by_token, chosen[self.lengths > 0]])
        return _sums(weights, self.order, self.starts), np.diff(self.starts, append=len(self.place))

    def own(self) -> np.ndarray:
        """How often each token's word, then each token's bigram, occurs in the token's own text."""
        _, starts, place = _runs(np.concatenate([self.doc, self.doc]) * len(self.keys) + self.place[:2 * self.n])
        return np.diff(starts, append=2 * self.n)[place]

    def losses(self, totals: np.ndarray, n_words: int, vocabulary: int, own: np.ndarray, without: np.ndarray) -> np.ndarray:
        """Mean negative log-probability of each text's words; ``without`` marks texts whose own counts are left out."""
        left_out = without[self.doc]
        found = totals[self.place[:2 * self.n]] - own * np.concatenate([left_out, left_out])
        in_words, in_pair = found[:self.n], found[self.n:]
        in_before = np.roll(in_words, 1)
        if self.n:  # every text starts once
            in_before[self.first] = totals[self.place[-1]] - left_out[self.first]
        single = (in_words + 1) / (n_words - self.lengths * without + vocabulary)[self.doc]
        loss = -np.log((in_pair + SMOOTHING * single) / (in_before + SMOOTHING))
        return np.bincount(self.doc, loss, len(self.lengths)) / np.maximum(self.lengths, 1)


def _add_up(sent: pd.DataFrame) -> pd.DataFrame:
    """Totals of one bucket's keys, for each group in the order of the keys it sent."""
    def joined(name: str) -> list[np.ndarray]:
        return [_unpack(data, n) for data, n in zip(sent[name], sent["n"])]

    keys = np.concatenate([np.cumsum(steps, dtype=np.uint64) for steps in joined("keys")])
    order, starts, place = _runs(keys)
    is_word = (keys[order[starts]] & _ODD).astype(bool)
    out, cuts = sent[["group", "bucket", "n"]].copy(), np.cumsum(sent["n"].to_numpy())[:-1]
    for name in ("target", "background"):
        sums = _sums(np.concatenate(joined(name)).astype(np.int64), order, starts)
        out[name] = [_pack(part) for part in np.split(sums[place], cuts)]
        out[f"{name}_words"] = int(sums[is_word].sum())
    out["vocabulary"] = int(is_word.sum())
    return out[[c.split()[0] for c in _TOTALS.split(", ")]]


def _texts(rows: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
    """The documents among a group's rows, and which of them are targets; other rows only name a target's key."""
    docs, named = rows[rows["is_doc"]], rows.loc[~rows["is_doc"], "k"]
    return docs, (docs["chosen"] | docs["k"].isin(named)).to_numpy(bool)


def score(docs: DataFrame, target: str | DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Score every document; ``target`` names a boolean column that marks the target documents (null: false),
    or is a table with the keys of the target documents, which spares shuffling all texts for a join.

    ``score`` is background loss minus target loss per token: higher means closer to the target.  A document's
    own words are left out of the counts it is scored with.  A text without words has null losses and score."""
    text_bytes = docs.agg(F.sum(F.octet_length(text).cast("bigint"))).first()[0] or 0
    groups = max(LEAST_GROUPS, -(-text_bytes // GROUP_BYTES))
    buckets = max(LEAST_GROUPS, groups // 2)
    bounds = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        texts, chosen = _texts(rows)
        group = _Group(texts["t"])
        cuts = np.searchsorted(group.keys, bounds)
        parts = [np.split(x, cuts) for x in (group.keys, *group.counts(chosen))]
        return pd.DataFrame({
            "group": rows["group"].iloc[0], "bucket": np.arange(buckets), "n": [len(k) for k in parts[0]],
            "keys": [_pack(np.diff(k, prepend=np.uint64(0))) for k in parts[0]],
            "target": [_pack(x) for x in parts[1]], "background": [_pack(x) for x in parts[2]]})

    def rate(rows: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        texts, chosen = _texts(rows)
        group, totals = _Group(texts["t"]), totals.sort_values("bucket")
        if totals["n"].sum() != len(group.keys):
            raise RuntimeError("the documents changed while they were scored")
        own, vocabulary, losses = group.own(), int(totals["vocabulary"].sum()), []
        for name, without in (("target", chosen), ("background", np.ones(len(texts), bool))):
            found = np.concatenate([_unpack(data, n) for data, n in zip(totals[name], totals["n"])]).astype(np.int64)
            loss = group.losses(found, int(totals[f"{name}_words"].sum()), vocabulary, own, without)
            losses.append(pd.Series(loss).astype(object).where(group.lengths > 0, None))
        a, b = losses
        return pd.DataFrame({"doc_id": texts["k"].to_numpy(), "n_tokens": group.lengths, "target_loss": a, "background_loss": b,
                             "score": [None if x is None else y - x for x, y in zip(a, b)]})

    k = F.col(key).cast("string")  # as text, a null doesn't turn ids into floats
    named = isinstance(target, DataFrame)
    rows = docs.select(F.pmod(F.xxhash64(F.coalesce(k, F.col(text))), F.lit(groups)).cast("bigint").alias("group"), k.alias("k"), F.col(text).alias("t"),
                       F.lit(False).alias("chosen") if named else F.coalesce(F.col(target), F.lit(False)).alias("chosen"), F.lit(True).alias("is_doc"))
    if named:
        rows = rows.union(target.where(F.col(key).isNotNull()).select(
            F.pmod(F.xxhash64(k), F.lit(groups)).cast("bigint"), k, F.lit(None).cast("string"), F.lit(True), F.lit(False)))
    totals = rows.groupBy("group").applyInPandas(count, _COUNTS).groupBy("bucket").applyInPandas(_add_up, _TOTALS)
    found = rows.groupBy("group").cogroup(totals.groupBy("group")).applyInPandas(rate, SCORES.replace("doc_id bigint", "doc_id string"))
    return found.withColumn("doc_id", F.col("doc_id").cast("bigint"))
