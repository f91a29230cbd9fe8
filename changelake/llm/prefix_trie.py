"""The trie of conversation prefixes: which conversations begin alike, and what caching would save.

Every distinct sequence of first turns is a node; the conversations that start with
it are its members.  Conversations are sorted, so a node's members stand side by
side.  Next to each stands the number of turns it shares with the one before it.
A range-minimum table over these numbers tells in one step whether a whole stretch
shares a prefix, so each prefix finds both ends of its members by binary search, on
its own and without a stack.

Tasks work block by block.  Only prefixes that continue in a neighbouring block are
merged afterwards.  Every figure of a node is a sum over its members, so a prefix
that a third of all conversations share costs one short row a block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.window import Window

#: Turns (and conversations) that a task holds at once.
BLOCK = 200_000

_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODE = ["key", "parent_key", "block", "conv_id", "depth", "parent_conv_id", *_SUMS, "ends"]
NODES = "key binary, parent_key binary, block bigint, conv_id bigint, depth bigint, parent_conv_id bigint, " + "".join(f"{c} bigint, " for c in _SUMS) + "ends string"


class RangeMinimum:
    """Minima of stretches of an array, from the minima of all stretches of 1, 2, 4, ... elements."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 ** len(self.levels) <= len(values):
            last, half = self.levels[-1], 2 ** (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Minimum of values[first..last], both included."""
        level = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), self.levels[0].dtype)
        for k, values in enumerate(self.levels):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(values[first[at]], values[last[at] - 2 ** k + 1])
        return out

    def extents(self, at: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Furthest elements to the left and right of ``at`` that are reached through shared prefixes of ``least`` turns.

        Element i holds what i shares with i - 1; each end is found by a binary search of its own."""
        left, right = at.copy(), at.copy()
        for k in reversed(range(len(self.levels))):
            values, step = self.levels[k], 2 ** k
            start = left - step + 1
            left = np.where((start >= 0) & (values[np.maximum(start, 0)] >= least), left - step, left)
            start = right + 1
            right = np.where((start < len(values)) & (values[np.minimum(start, len(values) - 1)] >= least), right + step, right)
        return left, right


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``counts`` items per row: its row, and its number within the row."""
    row = np.repeat(np.arange(len(counts)), counts)
    return row, np.arange(len(row)) - (np.cumsum(counts) - counts)[row]


def block_nodes(conv: np.ndarray, paths: list[bytes], words: np.ndarray, before: int, after: int, block: int = 0) -> pd.DataFrame:
    """Nodes of sorted conversations.  ``before`` and ``after`` are the turns that the first shares with the
    conversation before the block and the last with the one after it; -1 where there is none.

    A node that continues outside the block has a key; so does a node's parent that does."""
    n, size = len(conv), np.array([len(p) // 16 for p in paths])
    first = np.cumsum(size) - size
    digests = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2)
    pair, k = _spread(np.minimum(size[:-1], size[1:]))
    equal = (digests[first[pair] + k] == digests[first[pair + 1] + k]).all(axis=1)
    shared = np.concatenate([[before], np.bincount(pair, equal, n - 1).astype(np.int64)])
    inner = shared.copy()
    inner[0] = -1

    row, k = _spread(size - inner)
    depth = inner[row] + 1 + k
    left, right = RangeMinimum(inner).extents(row, depth)
    members = right - left + 1
    begins = shared[left] < depth  # no member in an earlier block

    place = depth * (n + 1) + left
    order = np.argsort(place)
    parent = order[np.maximum(np.searchsorted(place[order], place - (n + 1), "right") - 1, 0)]
    children = np.bincount(parent[begins & (depth > 0)], minlength=len(row))

    def total(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[right + 1] - sums[left]

    counted = np.concatenate([[0], np.cumsum(words)])
    common = counted[first + np.maximum(shared, 0)] - counted[first]  # words a conversation shares with the one before it
    above = counted[first[left] + np.maximum(depth - 1, 0)] - counted[first[left]]
    saved = total(common) - members * above + begins * (above - common[left])
    following = np.append(shared[1:], after)

    is_open = ((left == 0) & (before >= depth)) | ((right == n - 1) & (after >= depth))
    same = np.append((inner[1:] == size[1:]) & (size[1:] == size[:-1]), False)  # the next conversation is equal
    stop = np.minimum.accumulate(np.where(same, n, np.arange(n))[::-1])[::-1] + 1
    ends = np.full(len(row), "", object)
    for i in np.flatnonzero(size[left] == depth).tolist():
        ends[i] = ",".join(map(str, conv[left[i]:stop[left[i]]].tolist()))
    ends = [e if o else hashlib.sha256(e.encode()).hexdigest() for e, o in zip(ends, is_open.tolist())]

    def keys(of: np.ndarray, wanted: np.ndarray) -> list:
        out = np.full(len(row), None, object)
        for i in np.flatnonzero(wanted).tolist():
            out[i] = paths[left[of[i]]][16 * max(depth[of[i]] - 1, 0):16 * depth[of[i]]]
        return out

    smallest = RangeMinimum(conv).between(left, right)
    parent_open = is_open[parent] & (depth > 0)
    known = pd.Series(smallest[parent], dtype="Int64").mask(parent_open | (depth == 0))
    return pd.DataFrame(dict(zip(_NODE, [
        keys(np.arange(len(row)), is_open), keys(parent, parent_open), np.full(len(row), block), smallest, depth, known,
        members, children, total(following < size), saved, ends])))


def _paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digests of the first 1, 2, ... turns, one after the other."""
    for batch in batches:
        paths = []
        for turns in batch["path"]:
            running, turns, path = hashlib.blake2b(digest_size=16), bytes.fromhex(turns), []
            for i in range(0, len(turns), 16):
                running.update(turns[i:i + 16])
                path.append(running.digest())
            paths.append(b"".join(path))
        yield batch.assign(path=paths)


def _ends_of_partitions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    first = last = None
    for batch in batches:
        if len(batch):
            first, last = batch["path"].iloc[0] if first is None else first, batch["path"].iloc[-1]
    if first is not None:
        yield pd.DataFrame([(TaskContext.get().partitionId(), first, last)], columns=["part", "first", "last"])


def _shared_turns():
    @pandas_udf("bigint")
    def compute(a: pd.Series, b: pd.Series) -> pd.Series:
        def shared(x, y):
            if y is None:
                return -1
            n = min(len(x), len(y)) // 16
            x, y = (np.frombuffer(v, np.uint64, 2 * n).reshape(-1, 2) for v in (x, y))
            return int((x == y).all(axis=1).sum())

        return pd.Series([shared(x, y) for x, y in zip(a, b)], dtype="int64")

    return compute


def _merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add up the parts of nodes that span blocks; they arrive by node, then block."""
    node, digest = None, None

    def close():
        return {**node, "ends": digest.hexdigest()}

    for batch in batches:
        done = []
        for part in batch.to_dict("records"):
            if node is None or part["key"] != node["key"]:
                if node is not None:
                    done.append(close())
                node, digest, any_end = part, hashlib.sha256(part["ends"].encode()), bool(part["ends"])
                continue
            node["conv_id"] = min(node["conv_id"], part["conv_id"])
            for c in _SUMS:
                node[c] += part[c]
            if part["ends"]:
                digest.update((("," if any_end else "") + part["ends"]).encode())
                any_end = True
        yield pd.DataFrame(done, columns=_NODE).astype({"parent_conv_id": "Int64"})
    if node is not None:
        yield pd.DataFrame([close()], columns=_NODE).astype({"parent_conv_id": "Int64"})


def prefix_trie(turns: DataFrame, block: int = BLOCK) -> DataFrame:
    """Nodes of the prefix trie of (conv_id, position, role, text) rows, one row per turn.

    Turns follow each other by position; those with equal positions get a fixed order.  A null role or text
    counts as empty.  A row without a position adds its conversation but no turn; one without a conv_id is
    left out.  No conversations give no nodes; otherwise the node of depth 0 has them all.

    Per node: ``conv_id``, the smallest member; ``depth`` in turns; ``parent_conv_id``, the parent's smallest
    member; ``n_convs``, members; ``n_children``; ``n_leaves``, childless nodes at or below it; ``saved_tokens``,
    words that need not be processed again when each node at or below it is processed once for all its members;
    ``ends_sha256``, a digest of the members that end here (their ids in order, with commas), as there may be any
    number of them.

    A task holds ``block`` turns at a time, or one conversation, at about 50 bytes a turn."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct("position", role.alias("role"), F.md5(text.cast("binary")).alias("text"),
                    F.regexp_count(text, F.lit(r"[^ \t-\r]+")).cast("bigint").alias("words"))
    convs = (turns.where("conv_id is not null")
             .groupBy(F.col("conv_id").cast("bigint").alias("conv_id"))
             .agg(F.sort_array(F.collect_list(F.when(F.col("position").isNotNull(), turn))).alias("turns"))
             .select("conv_id", F.array_join(F.transform("turns", lambda t: F.md5(F.concat(t["text"], t["role"]).cast("binary"))), "").alias("path"),
                     F.transform("turns", lambda t: t["words"]).alias("words")))
    ordered = (convs.mapInPandas(_paths, "conv_id bigint, path binary, words array<bigint>")
               .repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").checkpoint())

    edges = ordered.select("path").mapInPandas(_ends_of_partitions, "part int, first binary, last binary")
    edges = edges.withColumn("next", F.lead("first").over(Window.orderBy("part")))  # one row per partition
    after = {r.part: r.shared for r in edges.select("part", _shared_turns()("last", "next").alias("shared")).collect()}
    before = dict(zip(sorted(after), [-1, *[after[p] for p in sorted(after)]]))

    def nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        held, turns, number, shared = [], 0, part << 32, before.get(part, -1)
        for batch in batches:
            for row in zip(batch["conv_id"].tolist(), batch["path"], batch["words"]):
                if turns >= block:  # this row shows where the block's nodes go on
                    conv, paths, words = zip(*held)
                    n = min(len(paths[-1]), len(row[1])) // 16
                    a, b = (np.frombuffer(p, np.uint64, 2 * n).reshape(-1, 2) for p in (paths[-1], row[1]))
                    following = int((a == b).all(axis=1).sum())
                    yield block_nodes(np.array(conv), list(paths), np.concatenate(words).astype(np.int64), shared, following, number)
                    held, turns, number, shared = [], 0, number + 1, following
                held.append(row)
                turns += len(row[2]) + 1
        if held:
            conv, paths, words = zip(*held)
            yield block_nodes(np.array(conv), list(paths), np.concatenate(words).astype(np.int64), shared, after[part], number)

    found = ordered.mapInPandas(nodes, NODES).checkpoint()
    merged = found.where("key is not null").repartition("key").sortWithinPartitions("key", "block").mapInPandas(_merge, NODES).checkpoint()
    every = found.where("key is null").union(merged)
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("found"))
    below = every.where("parent_key is not null").join(parents, "parent_key").withColumn("parent_conv_id", F.col("found")).select(*_NODE)
    return every.where("parent_key is null").union(below).select(
        "conv_id", "depth", "parent_conv_id", *_SUMS, F.col("ends").alias("ends_sha256"))
