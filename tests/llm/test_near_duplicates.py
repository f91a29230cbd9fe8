"""SimHash near-duplicates and document sketches on small, made-up texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from changelake.llm import simhash, sketches

DOCS = "doc_id bigint, text string, fingerprint string, key int"


def groups(bits: dict[int, int], distance: int) -> dict[int, int]:
    """Smallest reachable id per id, by comparing all pairs."""
    root = {i: i for i in bits}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in bits:
        for j in bits:
            if (bits[i] ^ bits[j]).bit_count() <= distance:
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {i: top(i) for i in bits}


@pytest.mark.parametrize("distance", [0, 1, 3, 6])
def test_close_fingerprints_share_a_key(spark, distance):
    rng = random.Random(distance)
    pairs = []
    for i in range(300):
        a, flips = rng.getrandbits(64), rng.sample(range(64), distance)
        pairs.append((i, *[x - (1 << 64) if x >> 63 else x for x in (a, a ^ sum(1 << f for f in flips))]))
    df = spark.createDataFrame(pairs, "i int, a bigint, b bigint")
    keys = [F.transform(simhash.chain_keys(F.col(c), distance), lambda k: k["key"]) for c in ("a", "b")]
    assert df.where(~F.arrays_overlap(*keys)).count() == 0


def test_groups_match_all_pairs(spark):
    rng = random.Random(1)
    bits = {}
    for i in range(40):
        start = rng.getrandbits(64)
        for _ in range(5):  # a chain: neighbours are close, its ends need not be
            bits[len(bits) + 1] = start
            start ^= sum(1 << f for f in rng.sample(range(64), rng.randint(1, 4)))
    nodes = spark.createDataFrame([(b - (1 << 64) if b >> 63 else b, i) for i, b in bits.items()], "bits bigint, node bigint")
    found = dict(simhash.components(simhash._links(nodes, 3, block=3)).collect())
    assert {i: found.get(i, i) for i in bits} == groups(bits, 3)


def test_candidate_keys_are_not_broadcast(spark):
    nodes = spark.range(3000).select(F.xxhash64("id").alias("bits"), F.col("id").alias("node"))
    links = simhash._links(nodes.groupBy("bits").agg(F.min("node").alias("node")), 3, block=100)
    assert links.collect() == []
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def test_odd_rows(spark):
    long = "one two three four five six seven eight nine ten " * 3000
    rows = [(5, "A quick test of copies", "x", 1), (3, "a QUICK\ttest of  copies", None, 2), (9, None, None, None),
            (7, "", None, None), (8, " \n", None, None), (2, long, None, 1), (4, long + "eleven", None, 1), (6, "alone here", None, 1),
            (6, "alone here", None, 1), (None, "no id", None, None)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(2, 2), (3, 3), (4, 2), (5, 3), (6, 6), (6, 6), (7, 7), (8, 7), (9, 7)]
    assert {r.fingerprint for r in got if r.doc_id in (7, 8, 9)} == {0}
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_forest_connects_what_is_close():
    bits = np.array([0x1234 ^ 1 << i for i in range(40, 60)], np.uint64)  # equal where chains start
    assert len(simhash.forest(bits, 3)) == len(bits) - 1


def sketched(spark, texts, **kw):
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "i int, text string, words int")
    return sketches.with_sketch(df, "text", "s", **kw)


def test_sketch_estimates(spark):
    words = [f"w{i}" for i in range(6000)]
    parts = [" ".join(words[:4000]), " ".join(words[2000:]), " ".join(words)]
    df = sketched(spark, parts, k=256).groupBy().pivot("i", [0, 1, 2]).agg(F.first("s"))
    a, b, c = (F.col(str(i)) for i in range(3))
    row = df.select(sketches.resemblance(a, b, 256), sketches.containment(a, c, 256), sketches.distinct_shingles(c, 256)).first()
    assert abs(row[0] - 1 / 3) < 0.12 and row[1] > 0.85 and abs(row[2] / 5996 - 1) < 0.25


def test_sketches_of_parts_merge(spark):
    df = sketched(spark, ["a b c d e f g", "x y z u v w", "", None], k=4).withColumn("g", F.lit(1))
    merged = sketches.merge_parts(df, ["g"], "s", k=4).first().s
    both = sorted(h for r in df.collect() for h in r.s)[:4]
    assert merged == both


def test_groups_of_empty_sketches_stay(spark):
    df = spark.createDataFrame([(1, [3, 5]), (1, None), (2, []), (2, None), (3, None), (None, [])], "g int, s array<bigint>")
    assert {r.g: r.s for r in sketches.merge_parts(df, ["g"], "s", k=2).collect()} == {1: [3, 5], 2: [], 3: [], None: []}


def test_sketches_of_odd_texts(spark):
    rows = [r.s for r in sketched(spark, [None, "", "?!", "Two words", "two, WORDS", "a a a a a a a a"]).orderBy("i").collect()]
    assert rows[:3] == [[], [], []] and rows[3] == rows[4] and len(rows[3]) == 1 and len(rows[5]) == 1
    empty = F.array().cast("array<bigint>")
    assert spark.range(1).select(sketches.resemblance(empty, empty), sketches.containment(empty, F.array(F.lit(1).cast("bigint")))).first() == (1.0, 1.0)
