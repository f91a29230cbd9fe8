"""Near-duplicate documents by SimHash, with pigeonring filtering.

A fingerprint has 64 bits, each the majority of that bit over the hashes of a
text's shingles.  Texts link when their fingerprints differ in few bits.

Candidates come from the pigeonring principle: cut the 64 bits into a ring of
m segments.  If two fingerprints differ in at most t bits, then from some
segment on, every chain of l consecutive segments differs in at most l * t / m
bits.  The first segments of such a chain are thus equal, and of the next few
all but one are; these bits are the key that brings candidates together.  The
rest of the chain is checked before the full distance.

Equal fingerprints are merged first.  Fingerprints that share a key give a
spanning forest of links instead of all pairs, so the work follows the number
of fingerprints, not the square of a group's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

SHINGLE = 3
DISTANCE = 3
SEGMENTS = 8
#: Fingerprints with one key that a single task compares; larger groups are split into pairs of blocks.
BLOCK = 20_000


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of a text's word shingles (repeats count); 0 without words.

    Words are split at ASCII white space, and A-Z count as a-z.  A text of fewer words is one shingle."""
    from xxhash import xxh64_intdigest

    found = text.encode().lower().split() if text else []
    if not found:
        return 0
    rows = zip(*[found[i:] for i in range(min(shingle, len(found)))])
    hashes = np.array([xxh64_intdigest(b" ".join(r), 42) for r in rows], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(shingle: int = SHINGLE):
    """Column function: text -> fingerprint, as a signed 64-bit integer."""
    @pandas_udf("bigint")
    def compute(text: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in text], np.uint64).astype(np.int64))

    return compute


def budgets(distance: int, segments: int = SEGMENTS) -> list[int]:
    """For 0, 1, ... differing bits: the longest chain of segments that may have no more."""
    return [min(segments, -(-(b + 1) * segments // distance) - 1) if distance else segments for b in range(distance + 1)]


def _mask(bits: int) -> int:
    return (1 << bits) - 1


def chain_keys(bits: Column, distance: int, segments: int = SEGMENTS) -> Column:
    """Per start of a chain and per segment that may differ: the fingerprint turned so that the chain comes
    first, and a key over the segments that must be equal."""
    width, longest = 64 // segments, budgets(distance, segments)
    equal, near = longest[0], longest[1] if distance else longest[0]
    out = []
    for start in range(segments):
        turned = bits if not start else F.shiftrightunsigned(bits, start * width).bitwiseOR(F.shiftleft(bits, 64 - start * width))
        for free in range(equal, near) if near > equal else [segments]:
            mask = _mask(near * width) & ~(_mask(width) << free * width)
            signed = mask - (1 << 64) if mask >> 63 else mask
            out.append(F.struct(F.xxhash64(F.lit(start * 64 + free), turned.bitwiseAND(F.lit(signed).cast("bigint"))).alias("key"), turned.alias("bits")))
    return F.array(*out)


def forest(bits: np.ndarray, distance: int, segments: int = SEGMENTS) -> list[tuple[int, int]]:
    """Links (positions) that connect all fingerprints within ``distance`` whose chain starts at bit 0."""
    steps = [(np.uint64(_mask(n * (64 // segments))), b) for b, n in enumerate(budgets(distance, segments))]
    rest, links, todo = np.arange(len(bits)), [], []
    while len(rest):
        if not todo:
            todo, rest = [rest[0]], rest[1:]
        i = todo.pop()
        differ, near = bits[rest] ^ bits[i], np.arange(len(rest))
        for mask, budget in steps:
            near = near[np.bitwise_count(differ[near] & mask) <= budget]
        near = near[np.bitwise_count(differ[near]) <= distance]
        if len(near):
            links += [(i, j) for j in rest[near]]
            todo += rest[near].tolist()
            rest = np.delete(rest, near)
    return links


def _links(nodes: DataFrame, distance: int, block: int) -> DataFrame:
    """Links a > b between nodes (bits, node) that connect all pairs within ``distance``."""
    keyed = nodes.select("node", F.explode(chain_keys(F.col("bits"), distance)).alias("c")).select("node", "c.key", "c.bits")
    shared = keyed.groupBy("key").count().where("count > 1")
    blocks = F.ceil(F.col("count") / block).cast("int")
    own = F.pmod(F.xxhash64("bits"), blocks).cast("int")
    cells = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(F.least(own, other).alias("a"), F.greatest(own, other).alias("b")))
    # Measured sizes don't count the rows that explode adds, so without the hint all keys may be broadcast.
    groups = keyed.join(shared.hint("merge"), "key").select("key", F.explode(cells).alias("cell"), "bits", "node")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(cell: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[int, int]]:
            bits, node = map(np.concatenate, zip(*cell))
            return [(max(node[i], node[j]), min(node[i], node[j])) for i, j in forest(bits, distance)]

        held, last = [], None
        for batch in batches:
            place, found = batch[["key", "a", "b"]].to_numpy(), []
            bits, node = batch["bits"].to_numpy().view(np.uint64), batch["node"].to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]).any(axis=1)])).tolist() if len(batch) else []
            for start, stop in zip(starts, [*starts[1:], len(batch)]):
                if held and tuple(place[start]) != last:
                    found += links(held)
                    held = []
                held.append((bits[start:stop], node[start:stop]))
                last = tuple(place[start])
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")
        if held:
            yield pd.DataFrame(links(held), columns=["a", "b"], dtype="int64")

    # A set number of partitions: they hold few bytes but much work, so they must not be merged by size.
    tasks = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (groups.select("key", "cell.a", "cell.b", "bits", "node").repartition(tasks, "key", "a", "b").sortWithinPartitions("key", "a", "b")
            .mapInPandas(compare, "a bigint, b bigint").distinct())


def components(links: DataFrame) -> DataFrame:
    """Smallest member of each connected component: (node, root), for every node of the links a > b except the roots.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its smaller ones,
    to the smallest node it knows.  Each round is checkpointed."""
    edges, seen = links.select(F.col("a").alias("u"), F.col("b").alias("v")).checkpoint(), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        joined = large.join(least, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = joined.select("e.u", "e.v").where("u > v").distinct().checkpoint()


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = SHINGLE,
                    distance: int = DISTANCE, block: int = BLOCK) -> DataFrame:
    """Group near-duplicate documents: doc_id, fingerprint (signed 64-bit), component_id.

    ``component_id`` is the smallest doc_id that links lead to, the document itself included.  Documents
    without words share fingerprint 0 and link like any others.  Rows with a null key are left out; repeated
    rows give repeated rows."""
    prints = docs.select(F.col(key).cast("bigint").alias("doc_id"), fingerprints(shingle)(F.col(text)).alias("fingerprint")).where("doc_id is not null").checkpoint()
    nodes = prints.groupBy(F.col("fingerprint").alias("bits")).agg(F.min("doc_id").alias("node"))
    roots = components(_links(nodes, distance, block))
    named = nodes.join(roots, "node", "left").select(F.col("bits").alias("fingerprint"), F.coalesce("root", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
