"""Language, quality, language-model scores and token counts on small, made-up texts."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from changelake.llm import language, lm_score, quality, token_counts

ENGLISH = "the a of and river house walks slowly through old green water with many stones under bright morning light".split()
GERMAN = "der die und fluss haus geht langsam durch altes wasser mit vielen steinen unter hellem morgen licht über".split()
DOCS = "doc_id bigint, text string, lang string, score double"


def texts(words, n, seed):
    rng = random.Random(seed)
    return [" ".join(rng.choices(words, k=rng.randint(5, 60))) for _ in range(n)]


def documents(spark):
    rows = [(i, t, "en", 0.5) for i, t in enumerate(texts(ENGLISH, 60, 1))] + [(100 + i, t, "de", None) for i, t in enumerate(texts(GERMAN, 60, 2))]
    return spark.createDataFrame(rows + [(None, "x", "en", None), (300, None, "en", None), (301, "the river", None, None)], DOCS)


def test_language(spark):
    model = language.fit(documents(spark))
    assert set(model.languages) == {"en", "de"}
    rows = [(1, "the old house under the stones", "de", None), (2, "der Fluss und das alte Haus", "en", None), (3, None, None, None),
            (4, "", None, None), (5, "123 ... 456", None, None), (6, "zzqx qqqq xxvv jjjj", None, None), (7, "the river and the water " * 50_000, None, None)]
    found = spark.createDataFrame(rows, DOCS).select("doc_id", language.detector(model)("text").alias("d")).select("doc_id", "d.*").collect()
    assert [r.lang for r in found[:5]] == ["en", "de", "und", "und", "und"] and found[6].lang == "en"
    assert [r.rejected for r in found] == [False, False, True, True, True, True, False]
    assert all(0 <= r.score <= 1 for r in found)


def test_language_rejects_texts_of_an_unknown_language(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null")
    for unknown in ("fr", "es"):
        model = language.fit(docs.where(F.col("lang") != unknown).where("doc_id % 3 != 0"))  # short texts included
        held = docs.where("length(text) >= 300").where((F.col("lang") == unknown) | (F.col("doc_id") % 3 == 0))
        found = held.select("lang", language.detector(model)("text")["rejected"].alias("rejected")).collect()
        assert np.mean([r.rejected for r in found if r.lang == unknown]) > 0.95
        assert np.mean([r.rejected for r in found if r.lang != unknown]) < 0.01


def test_language_without_labels(spark):
    model = language.fit(spark.createDataFrame([(1, "text", None, None)], DOCS))
    assert spark.createDataFrame([(1, "text", None, None)], DOCS).select(language.detector(model)("text")["lang"]).first()[0] == "und"


def test_quality(spark):
    good = [t.capitalize() + "." for t in texts(ENGLISH, 80, 3)]
    bad = ["$$$ CLICK " * (3 + i % 9) + "!!" for i in range(80)]  # made up
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(good + bad)], DOCS)
    labels = spark.createDataFrame([(i, int(i < 80), None) for i in range(160) if i % 4] + [(None, 1, None), (0, None, None)],
                                   "doc_id bigint, quality int, text string")
    model = quality.fit(docs, labels)
    scores = [r[0] for r in docs.orderBy("doc_id").select(quality.scorer(model)("text")).collect()]
    assert min(scores[:80]) >= 0.5 > max(scores[80:])
    odd = spark.createDataFrame([(1, None, None, None), (2, "", None, None), (3, "x " * 300_000, None, None)], DOCS)
    a, b, c = (r[0] for r in odd.orderBy("doc_id").select(quality.scorer(model)("text")).collect())
    assert a == b and 0 <= a <= 1 and 0 <= c <= 1


def test_quality_with_one_label_only():
    model = quality.fit_rows(np.array([quality.features("a b c")]), np.array([True]))
    assert model.score(np.array([quality.features("anything")])).tolist() == [0.5]


def test_target_texts_score_higher(spark):
    rows = [(i, t, i < 60, i) for i, t in enumerate(texts(ENGLISH, 120, 4) + texts(GERMAN, 120, 5))] + [(500, None, None, None), (501, "", True, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, good boolean, score int")
    found = {r.doc_id: r for r in lm_score.score(docs, "good").collect()}
    held = [found[i].score for i in range(60, 120)]
    assert min(held) > max(found[i].score for i in range(120, 240))
    assert found[500].score is None and found[501].n_tokens == 0 and len(found) == 242
    assert lm_score.score(docs.limit(0), "good").count() == 0


def plain_loss(text, others, vocabulary):
    """Loss of a text under a bigram model counted over the other texts, word by word."""
    pairs, before, single = Counter(), Counter(), Counter()
    for t in others:
        w = t.split()
        pairs.update(zip([None, *w], w))
        before.update([None, *w] if w else [])
        single.update(w)
    total, w, s = sum(single.values()), text.split(), lm_score.SMOOTHING
    return -np.mean([np.log((pairs[a, b] + s * (single[b] + 1) / (total + vocabulary)) / (before[a] + s)) for a, b in zip([None, *w], w)])


def test_losses_match_models_counted_without_the_text(spark):
    rows = [(i, t, i % 3 == 0) for i, t in enumerate(texts(ENGLISH, 40, 7) + ["the the the", "once", ""])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, good boolean")
    found = {r.doc_id: r for r in lm_score.score(docs, "good").collect()}
    named = spark.createDataFrame([(i,) for i, _, good in rows if good] + [(0,), (None,), (9999,)], "doc_id bigint")  # repeated, null and unknown keys too
    assert {r.doc_id: r for r in lm_score.score(docs, named).collect()} == found
    vocabulary = len({w for _, t, _ in rows for w in t.split()})
    for i, text, _ in rows[:-1]:
        others = [r for r in rows if r[0] != i]
        assert np.isclose(found[i].background_loss, plain_loss(text, [t for _, t, _ in others], vocabulary))
        assert np.isclose(found[i].target_loss, plain_loss(text, [t for _, t, good in others if good], vocabulary))
        assert np.isclose(found[i].score, found[i].background_loss - found[i].target_loss)


def test_rare_words_count(spark):
    """2,000 words are more frequent than the two topics' words, which alone tell the last two texts apart."""
    frequent = " ".join(f"w{i}" for i in range(2000))
    rows = [(i, frequent, i % 2 == 0) for i in range(20)] + [(20 + i, "w1 copper w2", True) for i in range(5)] + [(30 + i, "w1 velvet w2", False) for i in range(5)]
    rows += [(40, "w3 copper w4", False), (41, "w3 velvet w4", False)]
    found = {r.doc_id: r.score for r in lm_score.score(spark.createDataFrame(rows, "doc_id bigint, text string, good boolean"), "good").collect()}
    assert found[40] > found[41] + 0.1


def fewest_of_best(word, pieces, byte):
    """Best score and fewest pieces over all splits, without sharing prefixes."""
    best = {0: (0.0, 0)}
    for end in range(1, len(word) + 1):
        size = len(word[end - 1].encode())
        options = [(best[end - 1][0] + size * byte, -(best[end - 1][1] + size))]
        options += [(best[s][0] + pieces[word[s:end]], -(best[s][1] + 1)) for s in range(end) if word[s:end] in pieces]
        score, n = max(options)
        best[end] = score, -n
    return best[len(word)][1]


def test_token_counts_match_plain_search():
    rng = random.Random(6)
    pieces = {"".join(rng.choices("abc", k=rng.randint(1, 4))): -float(rng.randint(1, 9)) for _ in range(25)}
    words = ["".join(rng.choices("abcé", k=rng.randint(1, 12))) for _ in range(400)]
    counted = token_counts.PrefixCounter(pieces)
    assert counted.segment(words) == {w: fewest_of_best(w, pieces, min(pieces.values()) - 1) for w in words}


def test_token_counts_of_odd_texts(spark):
    pieces = {"▁": -3.0, "▁a": -1.0, "b": -2.0, "ab": -1.5}
    rows = [(1, None, None, None), (2, "", None, None), (3, "a b", None, None), (4, "a " * 100_000, None, None), (5, "a b", None, None)]
    found = spark.createDataFrame(rows, DOCS).orderBy("doc_id").select(token_counts.counter(pieces)("text")).collect()
    assert [r[0] for r in found] == [0, 0, 3, 100_001, 3]


def test_number_signs_are_no_letters(spark):
    known = spark.createDataFrame([(i, "the cat sat on the mat", "en") for i in range(5)], "doc_id bigint, text string, lang string")
    model = language.fit(known)
    texts = ["½ ²", "① ③", "Ⅷ", "42", "x²"]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", language.detector(model)("text")["lang"].alias("lang")).collect()
    assert {r.text: r.lang for r in found} == dict.fromkeys(texts[:4], "und") | {"x²": "en"}


def test_language_sample_is_the_smallest_hashes(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "if(id % 3 = 0, 'en', 'xx') AS lang", "concat('word', id) AS text")
    few = language.fit(docs, per_language=20, centroids=1)
    order = [r.doc_id for r in docs.where("lang = 'en'").orderBy(F.xxhash64("doc_id")).limit(20).collect()]
    same = language.fit(docs.where(F.col("doc_id").isin(order) | (F.col("lang") == "xx")), per_language=20, centroids=1)
    assert few.languages == ["en", "xx"] and np.array_equal(few.centroids, same.centroids)
