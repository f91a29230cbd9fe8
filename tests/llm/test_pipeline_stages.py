"""What each stage of the corpus pipeline keeps, on small, made-up documents."""

import random

import pytest

import corpus_pipeline
from changelake.llm import simhash

WORDS = {"en": "the a of and river house walks slowly through old green water with many stones under bright morning light".split(),
         "de": "der die und fluss haus geht langsam durch altes wasser mit vielen steinen unter hellem morgen licht über".split()}
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(lang, n, seed):
    rng = random.Random(seed)
    return " ".join(rng.choices(WORDS[lang], k=n))


def kept(stage, spark, rows, folder=""):
    docs = spark.createDataFrame([(i, t, lang, "made up", None) for i, t, lang in rows], SCHEMA)
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    return sorted((r.doc_id for r in found.collect()), key=lambda i: (i is not None, i))


def test_language_stage_drops_what_has_no_letters(spark):
    known = [(i, prose(lang, 40, i), lang) for i, lang in enumerate(["en", "de"] * 20)]
    odd = [(100, None, "en"), (101, "", None), (102, "½ 42 ...", "de"), (103, prose("en", 60, 9), None), (None, prose("de", 50, 8), "de")]
    assert kept(corpus_pipeline.known_language, spark, known + odd) == [None, *range(40), 103]


def test_language_stage_keeps_all_if_no_language_is_named(spark):
    rows = [(1, prose("en", 30, 1), None), (2, None, None), (2, None, None)]
    assert kept(corpus_pipeline.known_language, spark, rows) == [1, 2, 2]


def test_near_duplicate_stage_keeps_the_smallest_id(spark):
    text, other = prose("en", 400, 3), prose("de", 400, 4)
    rows = [(7, text, None), (3, text.upper(), "en"), (3, text.upper(), "en"), (5, other, None), (9, other + " ende", None), (None, text, None)]
    assert kept(corpus_pipeline.without_near_duplicates, spark, rows) == [3, 5]
    assert kept(corpus_pipeline.without_near_duplicates, spark, []) == []


def test_near_duplicate_stage_broadcasts_no_candidates(spark, monkeypatch):
    plans, components = [], simhash.components

    def observed(links):
        links.collect()
        plans.append(links._jdf.queryExecution().executedPlan().toString())
        return components(links)

    monkeypatch.setattr(simhash, "components", observed)
    texts = [f"{prose('en', 2000, i)} {end}" for end in ("here", "there") for i in range(40)]
    assert kept(corpus_pipeline.without_near_duplicates, spark, [(i, t, None) for i, t in enumerate(texts)]) == list(range(40))
    assert len(plans) == 1 and "Broadcast" not in plans[0]


@pytest.fixture
def benchmark(spark):
    from changelake.session import fresh_dir

    folder = fresh_dir(spark, "test-stages")
    items = [("q1", prose("en", 15, 5)), ("q2", "two words"), ("q3", None), (None, "")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, items[0][1]


def test_decontamination_stage_drops_a_twentieth_or_more(spark, benchmark):
    folder, item = benchmark
    rows = [(1, item, None), (2, prose("de", 200, 1) + " " + item, None), (3, prose("de", 400, 2) + " " + item, None), (4, None, None),
            (5, prose("de", 300, 3), None), (6, "only two words here", None)]
    assert kept(corpus_pipeline.without_benchmark, spark, rows, folder) == [3, 4, 5]
