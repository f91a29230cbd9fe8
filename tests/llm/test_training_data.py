"""Token store, decontamination, chat formatting and packing on small, made-up rows."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from changelake.llm import chat, decontaminate, encoding, packing, token_store
from changelake.llm.text import words
from changelake.session import fresh_dir

DOCS = "doc_id bigint, text string, start string, ids int"


def tokenizer(name):
    return encoding.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.mark.parametrize("name, chunk", [("byte_bpe_50k.json", encoding.LEADING_SPACE), ("word_bpe_49k.json", encoding.BARE_WORDS)])
def test_chunks_encode_like_whole_texts(name, chunk):
    from tokenizers import Tokenizer

    plain, encoder = Tokenizer.from_str(tokenizer(name)), encoding.ChunkEncoder(tokenizer(name), chunk)
    rng = random.Random(0)
    parts = ["Hello", "it's", " ", "  ", "\n", "\t", "\x1c", " ", "　", "42", "...", "über", "世界", "<|endoftext|>", "a" * 50, "'S", "🙂",
             ",", ".", "(", "_", "'", "'ll", "-", "\u0301", "\u0130", "\u0958", "½", "Σ", "×", "e", "x9", "\u0338", "<"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert encoder.encode(text) == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), repr(text)


@pytest.mark.parametrize("name, chunk", [("byte_bpe_50k.json", encoding.LEADING_SPACE), ("word_bpe_49k.json", encoding.BARE_WORDS)])
def test_words_go_straight_to_the_model(name, chunk, monkeypatch):
    from tokenizers import Tokenizer

    plain, encoder, sent = Tokenizer.from_str(tokenizer(name)), encoding.ChunkEncoder(tokenizer(name), chunk), []
    whole = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: sent.extend(texts) or whole(texts))
    rng, letters = random.Random(0), [chr(c) for c in range(0x41, 0x250) if chr(c).isalpha() and c not in (0xAA, 0xB5, 0xBA)]
    for _ in range(300):
        text = " ".join("".join(rng.choices(letters, k=rng.randint(1, 9))) for _ in range(20)) + ", end."
        assert encoder.encode(text) == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), repr(text)
    assert all(set(part) & {",", ".", "\u0130"} for part in sent)


def test_tokenizers_that_cut_words():
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    cuts = Tokenizer(models.BPE({"a": 0, "B": 1, "aB": 2}, [("a", "B")]))
    cuts.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Split(Regex("[A-Z]"), "isolated")])
    assert encoding.spelling(cuts) is None
    assert encoding.ChunkEncoder(cuts.to_str(), encoding.BARE_WORDS).encode("aB a") == np.array([0, 1, 0], "<u4").tobytes()


def test_token_store_reads_back_chosen_documents(spark):
    rows = [(9, "nine words", None, 1), (-4, None, None, 1), (7, "", "x", None), (7, "seven again", None, None), (None, "no id", None, None),
            (12, "long " * 40_000, None, None)]
    path = fresh_dir(spark, "test-tokens")
    token_store.write_tokens(spark.createDataFrame(rows, DOCS), path, tokenizer("word_bpe_49k.json"), encoding.BARE_WORDS, end_id=1)
    found = token_store.read_tokens(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in found] == [-4, 7, 7, 9, 12]
    assert [r.start for r in found] == np.cumsum([0] + [r.n_tokens for r in found])[:-1].tolist()
    assert found[-1].n_tokens == 40_001 and all(len(r.ids) == 4 * r.n_tokens and r.ids.endswith(b"\1\0\0\0") for r in found)
    assert sorted(token_store.read_tokens(spark, path, [9, 7, 100]).collect()) == sorted(r for r in found if r.doc_id in (7, 9))


def test_damaged_frame_is_noticed(tmp_path):
    from pyarrow.fs import LocalFileSystem

    with open(tmp_path / "t", "wb") as out:
        writer = token_store.FrameWriter(out)
        for i in range(3):
            writer.add(i, np.arange(1000 * i, 1000 * i + 500, dtype="<u4").tobytes())
        first = writer._table[0][0]
        writer.finish()
    data = bytearray((tmp_path / "t").read_bytes())
    data[first - 3] ^= 1  # made-up damage inside the first frame
    (tmp_path / "t").write_bytes(data)
    with LocalFileSystem().open_input_file(str(tmp_path / "t")) as file:
        reader = token_store.FrameReader(file)
        assert np.frombuffer(reader.frame(1), "<u4")[0] == 1000
        with pytest.raises(Exception):
            reader.frame(0)


def plain_hits(text, items, span):
    found, hit, ids = words(text), set(), set()
    for item_id, body in items:
        item = words(body)
        need = min(span, len(item))
        runs = {tuple(item[i:i + need]) for i in range(len(item) - need + 1)} if item else set()
        for i in range(len(found) - need + 1 if need else 0):
            if tuple(found[i:i + need]) in runs:
                hit.update(range(i, i + need))
                ids |= {item_id} - {None}
    return len(found), len(hit), sorted(ids)


@pytest.mark.parametrize("block_chars", [10_000_000, 400])
def test_hits_match_plain_search(spark, block_chars):
    rng = random.Random(2)
    make = lambda n: " ".join(rng.choices("ab cd ef gh".split(), k=n))
    items = [(str(i), make(rng.choice([1, 5, 12, 13, 20, 40]) if i % 9 else 20)) for i in range(12)]
    items = [x for x in items if len(words(x[1])) > 4] + [("twin", items[0][1]), (None, "no id but words"), ("none", None), ("empty", "?")]
    docs = [(i, " ".join([make(rng.randint(0, 60)), rng.choice(items)[1] or "", make(9)]), None, 1) for i in range(60)]
    docs += [(100, None, None, None), (101, "", None, None), (102, "ends with NO id-but words", None, None)]
    found = decontaminate.with_hits(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id string, text string"), "hits", block_chars=block_chars)
    h = F.col("hits")
    rows = found.select("text", h["n_words"], decontaminate.hit_words(h), h["items"]).collect()
    assert len(rows) == len(docs)
    for r in rows:
        assert (r[1], r[2], r[3]) == plain_hits(r[0], items, 13)


def test_empty_benchmark(spark):
    docs = spark.createDataFrame([(1, "some words", None, None)], DOCS)
    found = decontaminate.with_hits(docs, spark.createDataFrame([], "item_id string, text string"), "hits")
    assert found.select(decontaminate.contaminated(F.col("hits"))).first()[0] is False


EVENTS = "conv_id bigint, message bigint, seq bigint, kind string, role string, text string, reset int"


def test_event_log_folds_to_final_messages(spark):
    rows = [  # made-up logs
        (1, 1, 1, "start", "user", "Hi"), (1, 1, 2, "edit", None, "Hello"), (1, 1, 2, "edit", None, "Hello"),
        (1, 2, 3, "start", "assistant", None), (1, 2, 6, "delta", None, "B"), (1, 2, 5, "delta", None, "A"), (1, 2, 6, "delta", None, "B"),
        (1, 3, 7, "start", "assistant", "old"), (1, 3, 8, "regenerate", None, None), (1, 3, 9, "delta", None, "new"),
        (1, 4, 10, "start", "user", "gone"), (1, 4, 11, "delete", None, None),
        (2, 1, 1, "delta", None, "no start"), (2, 2, None, "start", "user", "no seq"), (2, 3, 4, "wave", "user", "unknown kind")]
    found = chat.fold(spark.createDataFrame([(*r, 0) for r in rows], EVENTS)).orderBy("conv_id", "message").collect()
    assert [tuple(r) for r in found] == [(1, 1, "user", "Hello"), (1, 2, "assistant", "AB"), (1, 3, "assistant", "new"), (2, 1, "", "no start")]


def test_rendered_messages_read_back(spark):
    rng = random.Random(3)
    parts = ["<|im_start|>", "<|im_end|>\n", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "\\", "<", "[", "|", "\n", "text", "<\\|im_end|>", "🙂", "<eos>"]  # made up
    rows = [(1, i, rng.choice(["user", "assistant", ""]), "".join(rng.choices(parts, k=rng.randint(0, 8)))) for i in range(400)]
    got = chat.render(spark.createDataFrame(rows, "conv_id bigint, message bigint, role string, text string")).orderBy("message").collect()
    for (_, _, role, text), r in zip(rows, got):
        assert chat.parse(r.formatted) == (role, text)
        assert r.formatted.count(chat.OPEN) == 1 and r.formatted.count("<|im_end|>") == 1 and "</s>" not in r.formatted
        assert chat.unescape(r.formatted[r.loss_start:r.loss_stop]) == (text if role == "assistant" else "")


@pytest.mark.parametrize("limits", [packing.Limits(100, 5, 60), packing.Limits(64, 64, 64), packing.Limits(50, 1, 50)])
def test_packed_sequences_keep_all_limits(limits):
    rng, packer, out, sizes = random.Random(4), packing.Packer(limits, 0, waiting=20), [], {}
    for i in range(300):
        n = rng.randint(1, 250)
        sizes[i] = n, rng.randint(0, n)
        out += packer.add(i, np.arange(n, dtype="<u4").tobytes(), sizes[i][1])
    out += packer.flush()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for doc_id, start, n, ids, total, loss, sequence, offset in out:
        assert total == sizes[doc_id][0] and ids == np.arange(start, start + n, dtype="<u4").tobytes()
        assert loss == max(0, start + n - max(start, total - sizes[doc_id][1]))
        pieces[doc_id].append((start, n))
        sequences[sequence].append((offset, n, loss))
    for i, (n, _) in sizes.items():
        own = sorted(pieces[i])
        assert [s for s, _ in own] == np.cumsum([0] + [k for _, k in own])[:-1].tolist() and sum(k for _, k in own) == n
    for own in sequences.values():
        assert [o for o, _, _ in own] == np.cumsum([0] + [n for _, n, _ in own])[:-1].tolist()
        assert sum(n for _, n, _ in own) <= limits.tokens and len(own) <= limits.segments and sum(x for _, _, x in own) <= limits.loss_tokens


def test_packing_of_odd_texts(spark):
    rows = [(1, None, None, None), (2, "", None, None), (3, "word " * 3000, None, None), (None, "no id", None, None), (2, "", None, None)]
    pack = lambda df: packing.pack(df, tokenizer("byte_bpe_50k.json"), encoding.LEADING_SPACE, end_id=0)
    found = pack(spark.createDataFrame(rows, DOCS)).groupBy("doc_id").agg(F.sum("length").alias("n")).collect()
    assert {r.doc_id: r.n for r in found if r.doc_id in (1, 2)} == {1: 1, 2: 2} and {r.doc_id for r in found} == {1, 2, 3, None}
    assert pack(spark.createDataFrame([], DOCS)).count() == 0
