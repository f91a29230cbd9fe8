"""The corpus operators applied to the tables of a folder: documents, labels, benchmark.

Each function reads whole tables and returns one row per document, or per piece
of a packed document.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm import decontaminate, encoding, language, lm_score, packing, quality, shared_passages, simhash, token_counts, token_store
from changelake.session import fresh_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold_of(key: str, folds: int) -> Column:
    """A stable fold number from a document's id."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out from fitting."""
    docs = _table(spark, folder, "documents")
    model = language.fit(docs.where(fold_of("doc_id", 5) != 0))
    found = docs.select("doc_id", (fold_of("doc_id", 5) == 0).alias("held_out"), language.detector(model)("text").alias("d"))
    return found.select("doc_id", "held_out", F.col("d.lang").alias("lang_pred"), F.col("d.score").alias("score"), "d.rejected")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, written to seekable compressed files and read back."""
    path = fresh_dir(spark, "tokens")
    token_store.write_tokens(_table(spark, folder, "documents"), path, encoding.read_tokenizer(_tokenizer_file("word_bpe_49k.json")),
                             encoding.BARE_WORDS, end_id=1)
    return token_store.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document consists of benchmark passages, and of which items."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    hits = decontaminate.with_hits(docs, _table(spark, folder, "benchmark"), "hits")
    h = F.col("hits")
    return hits.select("doc_id", h["n_words"].alias("n_words"), decontaminate.hit_words(h).alias("n_hit"),
                       F.size(h["items"]).cast("bigint").alias("n_items"),
                       F.sha2(F.concat_ws(",", F.array_sort(h["items"])).cast("binary"), 256).alias("items_sha256"),
                       decontaminate.contaminated(h).alias("contaminated"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out from fitting."""
    docs = _table(spark, folder, "documents")
    model = quality.fit(docs, _table(spark, folder, "labels").where(fold_of("doc_id", 3) != 1))
    scored = docs.select("doc_id", (fold_of("doc_id", 3) == 1).alias("held_out"), quality.scorer(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much closer every document is to the ones labelled good than to the corpus as a whole."""
    good = _table(spark, folder, "labels").where("quality = 1").select("doc_id")
    return lm_score.score(_table(spark, folder, "documents"), good)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document under a unigram model over a public vocabulary."""
    pieces = token_counts.vocabulary(_tokenizer_file("piece_bpe_32k.model"))
    docs = _table(spark, folder, "documents")
    return docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("bigint").alias("n_chars"),
                       token_counts.counter(pieces)("text").alias("n_tokens"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of at most 1024 tokens."""
    return pack(_table(spark, folder, "documents"))


def pack(docs: DataFrame) -> DataFrame:
    """Pieces of packed documents with a checksum of their ids."""
    pieces = packing.pack(docs, encoding.read_tokenizer(_tokenizer_file("byte_bpe_50k.json")), encoding.LEADING_SPACE, end_id=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def documents_without_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document belong to passages of earlier documents, and a digest of the others."""
    found = shared_passages.remove_shared(_table(spark, folder, "documents"))
    removed = F.aggregate("shared", F.lit(0).cast("bigint"), lambda n, s: n + s["length"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
