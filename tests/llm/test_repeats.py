"""Periodic runs, shared passages and conversation prefixes on small, made-up rows against plain Python."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from changelake.llm import periodic_runs, prefix_trie, shared_passages

DOCS = "doc_id bigint, text string, digest string, words int"


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i - start + period >= max(12, 2 * period):
                    found.setdefault((start, i - start + period), period)
                start = None
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_match_a_plain_search():
    rng = random.Random(7)
    for _ in range(400):
        n = rng.randint(0, 120)
        words = [rng.randrange(rng.choice([2, 4, 40])) for _ in range(n)]
        for _ in range(rng.randint(0, 4) if n > 20 else 0):
            start, period = rng.randrange(n), rng.randint(1, 12)
            for i in range(start + period, rng.randint(start, n)):
                words[i] = words[i - period]
        assert periodic_runs.find_runs(words) == plain_runs(words)


def test_runs_in_long_texts():
    assert periodic_runs.find_runs(["a"] * 300_000) == [(0, 300_000, 1)]
    assert periodic_runs.find_runs(list(range(100_000)) * 2) == [(0, 200_000, 100_000)]
    losing_a_word_a_round = [x for i in range(30_000) for x in (i, i - 2)]
    assert periodic_runs.find_runs(losing_a_word_a_round) == []


def test_runs_of_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "tick tock\n" * 8 + "end"), (4, "tick tock\n" * 8 + "end"), (None, "ha " * 11), (5, "ha ha " * 12)]
    df = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], DOCS)
    got = [r.r for r in df.select(periodic_runs.periodic_runs()("text").alias("r")).collect()]
    assert [(r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in got] == [
        (0, [], ""), (0, [], ""), (0, [], ""), *[(17, [(0, 16, 2)], "tick tock end")] * 2,
        (11, [], " ".join(["ha"] * 11)), (12, [(0, 12, 1)], "ha ha")]
    assert df.limit(0).select(periodic_runs.periodic_runs()("text")).count() == 0


def plain_removal(docs):
    """Kept words per row: a window goes if a smaller id has it."""
    first = {}
    for i, text in docs:
        w = (text or "").split()
        for j in range(len(w) - 12):
            first[tuple(w[j:j + 13])] = min(i, first.get(tuple(w[j:j + 13]), i))
    out = []
    for i, text in docs:
        w = (text or "").split()
        gone = {k for j in range(len(w) - 12) if first[tuple(w[j:j + 13])] < i for k in range(j, j + 13)}
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out)


def passages(seed, n):
    """Texts from few words, with shared lines, edited copies, exact copies and repeats."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefghij") + rng.choice("xyz")
    line, texts = [word() for _ in range(20)], []
    for _ in range(n):
        w = [word() for _ in range(rng.randint(0, 60))]
        kind = rng.randrange(5)
        if kind == 0 or kind == 1:
            at = rng.randint(0, len(w))
            w[at:at] = line[rng.randint(0, 4):rng.randint(14, 20)]
        elif kind == 2 and texts:
            w = rng.choice(texts).split()
            if w and rng.random() < 0.7:
                w[rng.randrange(len(w))] = word()
        elif kind == 3:
            w += [word()] * rng.randint(5, 40)
        texts.append(" ".join(w))
    return texts


@pytest.mark.parametrize("group, common", [(10_000, 200), (2, 200), (10_000, 20_000)])
def test_shared_passages_match_plain_windows(spark, monkeypatch, group, common):
    monkeypatch.setattr(shared_passages, "COMMON", common)  # the last case calls every repeated beginning common
    ids = random.Random(5).sample(range(-50, 400), 150)
    docs = list(zip(ids, passages(group, 150)))
    docs += [(ids[0], docs[0][1]), (ids[1], docs[2][1]), (ids[3], docs[9][1] + " " + docs[4][1]), (1000, None), (1001, ""), (1002, " \t")]
    df = spark.createDataFrame([(i, t, "clash", 1) for i, t in docs], DOCS).repartition(5)
    got = shared_passages.remove_shared(df, group=group).collect()
    assert sorted((r.doc_id, r.n_words, sum(s.length for s in r.shared), r.kept) for r in got) == plain_removal(docs)


def test_shared_passages_of_odd_tables(spark):
    assert shared_passages.remove_shared(spark.createDataFrame([], DOCS)).count() == 0
    long = " ".join(f"w{i % 5000}" for i in range(60_000))
    rows = spark.createDataFrame([(1, long, None, None), (2, "new " + long[:-5] + "end", None, None), (None, long, None, None)], DOCS)
    got = {r.doc_id: r for r in shared_passages.remove_shared(rows).collect()}
    assert got.keys() == {1, 2} and got[1].shared == []
    assert [tuple(s) for s in got[2].shared] == [(1, 59_999)] and got[2].kept == "new end"


def test_suffixes_over_several_batches(spark):
    """A group of suffixes that arrives in many pieces is still compared as a whole."""
    texts = passages(3, 40)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        got = shared_passages.remove_shared(spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted((r.doc_id, r.kept) for r in got) == [(i, kept) for i, _, _, kept in plain_removal(list(enumerate(texts)))]


def plain_trie(convs):
    """Nodes of {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for c in sorted(convs):
        for d in range(len(convs[c]) + 1):
            members[tuple(convs[c][:d])].append(c)
    below = lambda node: [m for m in members if m[:len(node)] == node]
    inner = {node[:-1] for node in members if node}
    return sorted((m[0], len(node), members[node[:-1]][0] if node else -1, len(m), sum(len(x) == len(node) + 1 for x in below(node)),
                   sum(x not in inner for x in below(node)), sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in below(node) if x))
                  for node, m in members.items())


@pytest.mark.parametrize("block", [1, 7, 200_000])
def test_trie_matches_plain_nodes(spark, block):
    rng = random.Random(block)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["hi", "hi there", "", "so it is"]))  # made-up chat
    convs = {c: [turn() for _ in range(rng.randint(0, 5))] for c in rng.sample(range(-20, 500), 120)}
    common = [("system", "be kind"), ("user", "go on then")]  # made up; a third of the conversations start like this
    for c in sorted(convs)[::3]:
        convs[c] = common + convs[c][:rng.randint(0, 2)]
    rows = [(c, i, role, text or None, 9) for c, turns in convs.items() for i, (role, text) in enumerate(turns)] + [(c, None, None, None, 9) for c in convs]
    df = spark.createDataFrame(rows, "conv_id bigint, position int, role string, text string, depth int").repartition(4)
    got = prefix_trie.prefix_trie(df, block=block).drop("ends_sha256").na.fill(-1).collect()
    assert sorted(map(tuple, got)) == plain_trie(convs)


def test_trie_of_odd_rows(spark):
    schema = "conv_id bigint, position int, role string, text string"
    assert prefix_trie.prefix_trie(spark.createDataFrame([], schema)).count() == 0
    only_empty = spark.createDataFrame([(3, None, None, None), (1, None, None, None), (None, 1, "user", "lost")], schema)
    r = prefix_trie.prefix_trie(only_empty).collect()
    assert [(x.conv_id, x.depth, x.parent_conv_id, x.n_convs, x.n_children, x.n_leaves, x.saved_tokens) for x in r] == [(1, 0, None, 2, 0, 1, 0)]
    repeated = spark.createDataFrame([(1, 0, None, "a b"), (1, 0, None, "a b"), (2, 5, "", "a b")], schema)  # made up: the same turn twice
    r = prefix_trie.prefix_trie(repeated).orderBy("depth").collect()
    assert [(x.depth, x.n_convs, x.n_leaves, x.saved_tokens) for x in r] == [(0, 2, 1, 2), (1, 2, 1, 2), (2, 1, 1, 0)]


def test_range_minimum():
    values = np.random.default_rng(0).integers(0, 9, 50)
    first, last = (a.ravel() for a in np.triu_indices(50))
    assert prefix_trie.RangeMinimum(values).between(first, last).tolist() == [values[a:b + 1].min() for a, b in zip(first, last)]


def test_tied_turns_have_one_order(spark):
    rows = [(c, 0, "user", t) for c, order in ((1, "ab"), (2, "ba")) for t in order]
    df = spark.createDataFrame(rows, "conv_id bigint, position int, role string, text string")
    assert prefix_trie.prefix_trie(df).agg(F.max("depth"), F.min("n_convs"), F.count("*")).first() == (2, 2, 3)
