"""Token counts under a unigram model, without producing the tokens.

A pre-token is split into the pieces with the highest total log-probability.
The best score of a prefix does not depend on what follows, so the distinct
pre-tokens of a batch form a trie whose nodes hold these forward scores: each
shared prefix is computed once.  Walking the sorted pre-tokens visits the trie
depth first, with the current path's scores on a stack.  The count at a
pre-token's last node is stored and added up per document.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import lru_cache

import pandas as pd
from pyspark.sql.functions import pandas_udf

#: A pre-token: a word with the spaces before it, or a line break.  No piece goes beyond one.
_PRE_TOKEN = re.compile(r"\n|▁*[^▁\n]+|▁+")
#: Characters of distinct pre-tokens whose counts a worker keeps before it starts afresh.
CACHE_CHARS = 4_000_000


def vocabulary(model_file: str) -> dict[str, float]:
    """Pieces of a SentencePiece file with log-probabilities.

    A byte-pair vocabulary lists pieces by falling frequency but has no probabilities; Zipf's law
    supplies them: the piece of rank r has a probability in proportion to 1 / r."""
    from sentencepiece import SentencePieceProcessor

    sp = SentencePieceProcessor(model_file=model_file)
    pieces = [sp.id_to_piece(i) for i in range(sp.get_piece_size())
              if not (sp.is_control(i) or sp.is_byte(i) or sp.is_unknown(i))]
    total = math.log(sum(1 / r for r in range(1, len(pieces) + 1)))
    return {p: -math.log(r) - total for r, p in enumerate(pieces, 1)}


class PrefixCounter:
    """Counts tokens of texts.  Characters without a piece cost one token per UTF-8 byte."""

    def __init__(self, pieces: dict[str, float]):
        self._pieces, self._longest = pieces, max(map(len, pieces), default=1)
        self._byte = min(pieces.values(), default=0.0) - 1
        self._counts: dict[str, int] = {}
        self._held = 0

    def segment(self, pre_tokens: list[str]) -> dict[str, int]:
        """Number of pieces of each pre-token; ties in score go to the fewer pieces."""
        get, longest, out = self._pieces.get, self._longest, {}
        path, score, count = "", [0.0], [0]
        for word in sorted(pre_tokens):
            shared = 0
            for a, b in zip(path, word):
                if a != b:
                    break
                shared += 1
            del score[shared + 1:], count[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                size = len(word[end - 1].encode("utf-8", "surrogatepass"))
                best, fewest = score[end - 1] + size * self._byte, count[end - 1] + size
                for start in range(max(0, end - longest), end):
                    if (p := get(word[start:end])) is not None:
                        s, n = score[start] + p, count[start] + 1
                        if s > best or s == best and n < fewest:
                            best, fewest = s, n
                score.append(best)
                count.append(fewest)
            path, out[word] = word, count[len(word)]
        return out

    def count(self, texts: list[str | None]) -> list[int]:
        split = [_PRE_TOKEN.findall("▁" + t.replace(" ", "▁")) if t else [] for t in texts]
        if self._held > CACHE_CHARS:
            self._counts.clear()
            self._held = 0
        new = {w for words in split for w in words if w not in self._counts}
        self._counts.update(self.segment(list(new)))
        self._held += sum(map(len, new))
        get = self._counts.__getitem__
        return [sum(map(get, words)) for words in split]


@lru_cache(maxsize=2)
def _counter(pieces: tuple[tuple[str, float], ...]) -> PrefixCounter:
    return PrefixCounter(dict(pieces))


def counter(pieces: dict[str, float]):
    """Column function: text -> number of tokens; 0 for null and empty texts."""
    known = tuple(pieces.items())

    @pandas_udf("bigint")
    def count(text: pd.Series) -> pd.Series:
        own, counts = _counter(known), []
        for i in range(0, len(text), 500):
            counts += own.count(text.iloc[i:i + 500].tolist())
        return pd.Series(counts, dtype="int64")

    return count
