"""Language identification by nearest centroid.

A text becomes a normalised TF-IDF vector of hashed letter trigrams.  Each
language is described by several centroids, found by spherical k-means over
a bounded sample of labelled texts.  A text takes the language of the centroid
with the highest cosine; one that is far from every centroid is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.window import Window

#: Length of a vector: trigrams are hashed into this many places.
PLACES = 4096
#: Labelled texts per language the centroids are fitted on (8 KB each on Spark's driver).
SAMPLE_PER_LANGUAGE = 500
#: From so many distinct trigrams on, a text counts as long: its cosine hardly depends on chance.
LONG = 64
UNDETERMINED = "und"

_LETTERS = re.compile(r"[^\W\d_]+")
_SLICE = 1 << 20


def trigram_counts(text: str | None) -> np.ndarray | None:
    """Counts of hashed trigrams over the bytes of the text's lower-cased words; None without a letter."""
    if not text or not any(map(str.isalpha, text)):  # number signs such as ½ are no letters
        return None
    words = _LETTERS.findall(text.lower())
    data = np.frombuffer(f" {' '.join(words)} ".encode(), np.uint8)
    counts = np.zeros(PLACES, np.int64)
    for i in range(0, len(data) - 2, _SLICE):
        b = data[i:i + _SLICE + 2].astype(np.uint32)
        gram = (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]
        counts += np.bincount((gram * np.uint32(2654435761)) >> np.uint32(20), minlength=PLACES)
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _is_long(counts: np.ndarray) -> np.ndarray:
    return (counts > 0).sum(axis=1) >= LONG


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]  # one per centroid
    centroids: np.ndarray
    idf: np.ndarray
    least_cosine: tuple[float, float]  # short and long texts below it are rejected

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per row of log counts: index of the nearest centroid, and its cosine."""
        cosine = _unit(counts * self.idf) @ self.centroids.T
        best = cosine.argmax(axis=1)
        return best, np.clip(cosine[np.arange(len(best)), best], 0, 1)

    def bound(self, counts: np.ndarray) -> np.ndarray:
        """Per row of log counts: the cosine below which it is rejected."""
        return np.array(self.least_cosine)[_is_long(counts).astype(int)]


def _cluster(unit: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means; the first centroids are rows far from each other."""
    chosen = [0]
    near = unit @ unit[0]
    while len(chosen) < min(k, len(unit)):
        chosen.append(int(near.argmin()))
        near = np.maximum(near, unit @ unit[chosen[-1]])
    centroids = unit[chosen]
    for _ in range(rounds):
        own = (unit @ centroids.T).argmax(axis=1)
        centroids = _unit(np.stack([unit[own == c].sum(axis=0) if (own == c).any() else centroids[c]
                                    for c in range(len(centroids))]))
    return centroids


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", centroids: int = 4,
        per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit centroids on up to ``per_language`` texts of each language, picked by a hash of ``key``.

    Rows whose text, language or key is null are left out, as are texts without letters.  Without
    any labelled text the model has no centroid and leaves every text undetermined."""
    @pandas_udf("binary")
    def packed_counts(text: pd.Series) -> pd.Series:
        rows = map(trigram_counts, text)
        return pd.Series([None if c is None else np.log1p(c).astype(np.float16).tobytes() for c in rows], dtype=object)

    known = labelled.select(F.col(key).alias("k"), F.col(lang).alias("lang")).where("k is not null and lang is not null")
    # The smallest hashes of each language.  A bound that four times as many stay below keeps the rest from being sorted.
    share = {r.lang: min(1.0, 4 * per_language / r["count"]) for r in known.groupBy("lang").count().collect()}
    bounds = F.create_map(*[F.lit(v) for name, s in share.items() for v in (name, min(2 ** 63 - 1, int(s * 2 ** 64) - 2 ** 63))])
    few = known.where(F.xxhash64("k") <= bounds[F.col("lang")]) if share else known
    order = Window.partitionBy("lang").orderBy(F.xxhash64("k"), "k")
    picked = few.withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language).select("k").distinct()
    rows = (labelled.select(F.col(key).alias("k"), F.col(lang).alias("lang"), F.col(text).alias("text"))
            .where("lang is not null").join(F.broadcast(picked), "k")  # at most per_language keys a language
            .select("lang", packed_counts.asNondeterministic()("text").alias("v"))  # or the filter would run it on all texts, before the join
            .where("v is not null").collect())
    if not rows:
        return LanguageModel([], np.zeros((0, PLACES), np.float32), np.ones(PLACES, np.float32), (0.0, 0.0))
    labels = np.array([r.lang for r in rows])
    counts = np.stack([np.frombuffer(r.v, np.float16) for r in rows]).astype(np.float32)
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    unit, names, found = _unit(counts * idf), [], []
    for name in sorted(set(labels)):
        own = _cluster(unit[labels == name], centroids)
        names += [str(name)] * len(own)
        found.append(own)
    nearest = np.concatenate(found)
    usual = (unit @ nearest.T).max(axis=1)
    # A share of the cosine that nearly every labelled text reaches: half for short texts, more for long ones, which vary less.
    long = usual[_is_long(counts)]
    short = float(np.quantile(usual, 0.002)) / 2
    return LanguageModel(names, nearest.astype(np.float32), idf, (short, 0.7 * float(np.quantile(long, 0.002)) if len(long) else short))


def detector(model: LanguageModel):
    """Column function: text -> struct(lang, score, rejected).

    ``lang`` is the nearest centroid's language and ``score`` its cosine, 0 to 1.  ``rejected`` is true
    when that cosine is below the model's bound for texts of its length.  A text that is null or has no letter gets 'und', 0, true."""
    @pandas_udf("lang string, score double, rejected boolean")
    def detect(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            lang, score, bound = np.full(len(batch), UNDETERMINED, object), np.zeros(len(batch)), np.zeros(len(batch))
            for i in range(0, len(batch) if model.languages else 0, 256):
                rows = [(i + j, c) for j, t in enumerate(batch.iloc[i:i + 256]) if (c := trigram_counts(t)) is not None]
                if rows:
                    at = [j for j, _ in rows]
                    counts = np.log1p(np.stack([c for _, c in rows])).astype(np.float32)
                    best, score[at] = model.nearest(counts)
                    bound[at] = model.bound(counts)
                    lang[at] = [model.languages[b] for b in best]
            yield pd.DataFrame({"lang": lang, "score": score, "rejected": (lang == UNDETERMINED) | (score < bound)})

    return detect.asNondeterministic()  # so that a filter and a projection share one evaluation
