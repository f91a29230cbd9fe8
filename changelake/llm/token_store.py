"""Token ids in seekable Zstandard files.

A file holds one independent frame per document, in ascending document order,
then one frame with the document ids, then a seek table in a skippable frame:
compressed size, content size and checksum (low half of XXH64) of every frame.
Any Zstandard tool can decompress the whole file; a reader that wants a few
documents reads the table and decompresses only their frames.

Files get names of their own in every task attempt.  The manifest, written
when all are done, names the files that count, so a lost executor or a
repeated task leaves no wrong data behind.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from changelake.llm.encoding import chunk_encoder

# The seekable format's numbers: skippable frame, seek table footer, and the flag for checksums.
_SKIPPABLE, _SEEKABLE, _CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80

MANIFEST = "file string, first_id bigint, last_id bigint, documents bigint, tokens bigint"
DOCUMENTS = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


class FrameWriter:
    """Writes documents to an open binary stream, one frame each."""

    def __init__(self, out):
        import xxhash
        import zstandard

        self._out, self._compress, self._hash = out, zstandard.ZstdCompressor(level=3).compress, xxhash.xxh64_intdigest
        self._table, self._doc_ids = [], []

    def _frame(self, content: bytes) -> None:
        frame = self._compress(content)
        self._out.write(frame)
        self._table.append((len(frame), len(content), self._hash(content) & 0xFFFFFFFF))

    def add(self, doc_id: int, ids: bytes) -> None:
        self._frame(ids)
        self._doc_ids.append(doc_id)

    def finish(self) -> None:
        self._frame(np.asarray(self._doc_ids, "<i8").tobytes())
        table = np.asarray(self._table, "<u4").tobytes() + struct.pack("<IBI", len(self._table), _CHECKSUMS, _SEEKABLE)
        self._out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)


class FrameReader:
    """Reads documents of a file that can be sought in."""

    def __init__(self, file):
        self._file = file
        size = file.size()
        frames, flags, magic = struct.unpack("<IBI", self._at(size - 9, 9))
        if magic != _SEEKABLE or flags != _CHECKSUMS:
            raise ValueError("not a seekable file with checksums")
        self._table = np.frombuffer(self._at(size - 9 - 12 * frames, 12 * frames), "<u4").reshape(-1, 3)
        self._starts = np.concatenate([[0], np.cumsum(self._table[:, 0], dtype=np.int64)])
        self.doc_ids = np.frombuffer(self.frame(frames - 1), "<i8")
        self.n_tokens = self._table[:-1, 1].astype(np.int64) // 4

    def _at(self, start: int, size: int) -> bytes:
        self._file.seek(start)
        return self._file.read(size)

    def frame(self, i: int) -> bytes:
        import xxhash
        import zstandard

        content = zstandard.ZstdDecompressor().decompress(self._at(int(self._starts[i]), int(self._table[i, 0])))
        if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != self._table[i, 2]:
            raise ValueError(f"frame {i} does not match its checksum")
        return content


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str, chunk: str, end_id: int,
                 key: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append ``end_id`` and store the ids under the new folder ``path``.

    ``path`` must be visible to all executors.  A null text is stored as an empty one.  Documents with the
    same id are all stored, next to each other; rows without an id are left out, as no reader could ask for them."""
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow.fs import FileSystem

        encoder, end, writer = chunk_encoder(tokenizer_json, chunk), struct.pack("<I", end_id), None
        documents = tokens = 0
        for batch in batches:
            for doc_id, body in zip(batch["k"].tolist(), batch["text"]):
                if writer is None:
                    fs, folder = FileSystem.from_uri(path)
                    name, first = f"{uuid.uuid4().hex}.zst", doc_id
                    fs.create_dir(f"{folder}/files")
                    out = fs.open_output_stream(f"{folder}/files/{name}", compression=None)  # the frames are compressed already
                    writer = FrameWriter(out)
                ids = encoder.encode(body) + end
                writer.add(doc_id, ids)
                documents, tokens, last = documents + 1, tokens + len(ids) // 4, doc_id
        if writer is not None:
            writer.finish()
            out.close()
            yield pd.DataFrame([(name, first, last, documents, tokens)], columns=["file", "first_id", "last_id", "documents", "tokens"])

    rows = docs.select(F.col(key).cast("bigint").alias("k"), F.col(text).alias("text")).where("k is not null")
    rows.repartitionByRange("k").sortWithinPartitions("k").mapInPandas(write, MANIFEST).write.parquet(f"{path}/manifest")


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of a store: doc_id, start (ids of all documents before it), n_tokens, ids (binary).

    With ``doc_ids``, only the frames of these documents are read and decompressed."""
    wanted = None if doc_ids is None else np.unique(np.asarray(doc_ids, np.int64))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow.fs import FileSystem

        fs, folder = FileSystem.from_uri(path)
        for batch in batches:
            for name, start in zip(batch["file"], batch["start"]):
                with fs.open_input_file(f"{folder}/files/{name}") as file:
                    reader = FrameReader(file)
                    starts = start + np.concatenate([[0], np.cumsum(reader.n_tokens)])
                    picked = np.arange(len(reader.doc_ids)) if wanted is None else np.flatnonzero(np.isin(reader.doc_ids, wanted))
                    for i in range(0, len(picked), 500):
                        at = picked[i:i + 500]
                        yield pd.DataFrame({"doc_id": reader.doc_ids[at], "start": starts[at], "n_tokens": reader.n_tokens[at],
                                            "ids": [reader.frame(j) for j in at]})

    files = spark.read.parquet(f"{path}/manifest")
    before = Window.orderBy("first_id", "last_id", "file").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    files = files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    if wanted is not None:
        files = files.where(F.exists(F.array(*map(F.lit, wanted.tolist())).cast("array<bigint>"),
                                     lambda i: i.between(F.col("first_id"), F.col("last_id"))))
    return files.repartition(max(1, spark.sparkContext.defaultParallelism * 2)).mapInPandas(read, DOCUMENTS)
