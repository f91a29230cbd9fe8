"""Packing of token sequences by vector bin packing.

Every example has three sizes: tokens, segments (one) and tokens that bear
loss.  A sequence has a limit for each.  The dot-product heuristic fills a
sequence with the example whose sizes point most in the direction of the room
left; when none fits whole, one is cut to fill the sequence to the end.

Tasks pack what they read on their own, so nothing is shuffled; each leaves at
most a few sequences part full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.llm.encoding import chunk_encoder

PIECES = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, loss_tokens bigint, "
          "sequence_id bigint, offset bigint")


@dataclass(frozen=True)
class Limits:
    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024


class Packer:
    """Examples wait here until a sequence has room.  An example's last ``loss`` tokens bear loss."""

    def __init__(self, limits: Limits, first_sequence: int, waiting: int = 256):
        self.limits, self.sequence, self.waiting = limits, first_sequence, waiting
        self._size = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self._examples: list[tuple] = []
        self._left = np.zeros((0, 2), np.int64)  # tokens and loss tokens of each example still to place
        self._new: list[tuple[int, int]] = []

    def add(self, doc_id, ids: bytes, loss: int) -> Iterator[tuple]:
        """Take an example; yields the pieces of sequences that are complete by now."""
        self._examples.append([doc_id, ids, len(ids) // 4, loss])
        self._new.append((len(ids) // 4, loss))
        if len(self._examples) >= 2 * self.waiting:
            yield from self.flush(self.waiting)

    def flush(self, keep: int = 0) -> Iterator[tuple]:
        """Fill sequences until at most ``keep`` examples wait."""
        self._left = np.concatenate([self._left, np.array(self._new, np.int64).reshape(-1, 2)])
        self._new = []
        while len(self._examples) > keep:
            yield from self._fill()

    def _fill(self) -> Iterator[tuple]:
        room, offset, done = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens]), 0, []
        left = self._left
        while room[0] > 0 and room[1] > 0:
            # Tokens of each example that could go in: all, or as many as the room and the loss limit allow.
            free = left[:, 0] - left[:, 1]
            take = np.minimum(np.minimum(left[:, 0], room[0]), free + room[2])
            whole = take == left[:, 0]
            bearing = np.maximum(take - free, 0)
            fit = (take * room[0] / self._size[0] ** 2 + room[1] / self._size[1] ** 2 + bearing * room[2] / self._size[2] ** 2)
            # Rather than cut an example, take a whole one or fill a whole sequence; the last segment just has to close it.
            uncut = (whole | (take == self.limits.tokens)) & (room[1] > 1 or offset == 0)
            i = int(np.where(take > 0, fit + uncut * 4.0, -1.0).argmax()) if len(left) else -1
            if i < 0 or take[i] <= 0:
                break
            doc_id, ids, total, loss = self._examples[i]
            n, start = int(take[i]), total - int(left[i, 0])
            yield doc_id, start, n, ids[4 * start:4 * (start + n)], total, int(bearing[i]), self.sequence, offset
            room, offset = room - [n, 1, int(bearing[i])], offset + n
            left[i] -= [n, int(bearing[i])]
            if not left[i, 0]:
                left[i, 1] = 0
                done.append(i)
        if done:
            self._left = np.delete(left, done, axis=0)
            gone = set(done)
            self._examples = [e for i, e in enumerate(self._examples) if i not in gone]
        self.sequence += 1


def pack(docs: DataFrame, tokenizer_json: str, chunk: str, end_id: int, key: str = "doc_id", text: str = "text",
         limits: Limits = Limits()) -> DataFrame:
    """Encode every text, append ``end_id`` and place all ids into sequences within ``limits``.

    One row per piece: the document, the ids before the piece in it, the piece's length and ids, the document's
    length, the loss-bearing tokens of the piece, its sequence and its offset there.  In documents every token
    bears loss.  A null text counts as empty, so it is packed as one end token; repeated rows are packed each."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = chunk_encoder(tokenizer_json, chunk), end_id.to_bytes(4, "little")
        packer, rows = Packer(limits, TaskContext.get().partitionId() << 40), []
        columns = [c.split()[0] for c in PIECES.split(", ")]
        for batch in batches:
            for k, body in zip(batch["k"], batch["text"]):
                ids = encoder.encode(body) + end
                rows.extend(packer.add(k, ids, len(ids) // 4))
                if len(rows) >= 2000:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
        rows.extend(packer.flush())
        if rows:
            yield pd.DataFrame(rows, columns=columns)

    rows = docs.select(F.col(key).cast("string").alias("k"), F.col(text).alias("text"))  # as text, a null doesn't turn ids into floats
    return rows.mapInPandas(run, PIECES.replace("doc_id bigint", "doc_id string")).withColumn("doc_id", F.col("doc_id").cast("bigint"))
