"""Text quality by pairwise ranking (Bradley-Terry).

From texts labelled good and bad, preference pairs are drawn: the good text
should win against the bad one.  The logistic loss on the difference of their
features gives a weight per feature, hence a score for any text.  The score at
the quantile that matches the share of bad labels becomes the threshold.
"""

from __future__ import annotations

import math
import operator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: Labelled texts the weights are fitted on, at most.
SAMPLE = 20_000

_CLASSES = [  # characters whose share of the text is a feature
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".,;:'\"()-", b"!?", b"#$%&*+/<=>@\\^_`{|}~[]", b" \t\r\n",
]
_FEATURES = len(_CLASSES) + 10


def features(text: str | None) -> list[float]:
    """Shares and logarithms that describe a text's form; a null text counts as empty."""
    data = (text or "").encode()
    n, found, lines = len(data) + 1, data.split(), data.split(b"\n")
    count = len(found) + 1
    shares = [(len(data) - len(data.translate(None, c))) / n for c in _CLASSES]
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    distinct = len(set(found))
    small = 1e-3
    return [math.log(small + s) for s in shares] + [
        math.log(small + sum(map(operator.eq, found, found[1:])) / count),  # words repeated at once
        math.log(small + sum(map(operator.eq, found, found[2:])) / count),
        math.log((1 + distinct) / count),
        math.log(small + 1 - len(set(lines)) / len(lines)),
        math.log(small + (lengths == 1).sum() / count),
        math.log(small + (lengths <= 3).sum() / count),
        math.log(small + (lengths >= 16).sum() / count),
        math.log(1 + len(found)),
        math.log(1 + n / count),
        math.log(1 + n / len(lines)),
    ]


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float
    spread: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1; at least 0.5 for texts at or above the threshold."""
        z = (np.clip((rows - self.mean) / self.scale, -8, 8) @ self.weights - self.threshold) / self.spread
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _rank(difference: np.ndarray, penalty: float = 1e-3, rounds: int = 30) -> np.ndarray:
    """Weights that minimise the mean logistic loss of -difference @ weights, by Newton's method."""
    w, eye = np.zeros(difference.shape[1]), np.eye(difference.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(np.clip(difference @ w, -30, 30)))  # chance that the worse text wins
        gradient = penalty * w - difference.T @ p / len(p)
        curve = (difference * (p * (1 - p))[:, None]).T @ difference / len(p) + penalty * eye
        step = np.linalg.solve(curve, gradient)
        w = w - step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_rows(rows: np.ndarray, good: np.ndarray, pairs: int = 50_000) -> QualityModel:
    """Fit on feature rows and whether each is labelled good.  With one label only, every score is 0.5."""
    wins, losses = np.flatnonzero(good), np.flatnonzero(~good)
    mean, scale = (rows.mean(axis=0), rows.std(axis=0) + 1e-6) if len(rows) else (np.zeros(_FEATURES), np.ones(_FEATURES))
    if not len(wins) or not len(losses):
        return QualityModel(mean, scale, np.zeros(_FEATURES), 0.0, 1.0)
    z, rng = np.clip((rows - mean) / scale, -8, 8), np.random.default_rng(0)
    w = _rank(z[rng.choice(wins, pairs)] - z[rng.choice(losses, pairs)])
    raw = np.sort(z @ w)
    # The middle of the gap between the scores on either side of the quantile.
    threshold = float(raw[len(losses) - 1] + raw[len(losses)]) / 2
    return QualityModel(mean, scale, w, threshold, float(raw.std()) / 4 + 1e-6)


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text", key: str = "doc_id",
        sample: int = SAMPLE) -> QualityModel:
    """Fit on up to ``sample`` labelled documents, picked by a hash of their key; null labels don't count."""
    @pandas_udf("array<double>")
    def described(text: pd.Series) -> pd.Series:
        return pd.Series([features(t) for t in text], dtype=object)

    picked = (labels.select(F.col(key).alias("k"), F.col(label).alias("good")).where("k is not null and good is not null")
              .orderBy(F.xxhash64("k"), "k").limit(sample))
    rows = (docs.select(F.col(key).alias("k"), F.col(text).alias("text"))
            .join(F.broadcast(picked), "k")  # at most `sample` short rows
            .select("k", "good", described("text").alias("x")).orderBy("k", "good").collect())
    return fit_rows(np.array([r.x for r in rows]).reshape(-1, _FEATURES), np.array([r.good > 0 for r in rows], bool))


def scorer(model: QualityModel):
    """Column function: text -> score.  Null and empty texts get the score of a text without any character."""
    @pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([features(t) for t in text]).reshape(-1, _FEATURES)))

    return score.asNondeterministic()
