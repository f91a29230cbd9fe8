"""Token ids of whole texts with a ready-made tokenizer.

Byte-pair merges never cross a pre-token, so a text can be cut into chunks
that each hold whole pre-tokens.  Workers encode a chunk when they first meet it
and then look it up for as long as it stays in use.  A new chunk is cut further at
ASCII punctuation, so that ``word``, ``word,`` and ``(word`` share their parts.  New
words of Latin letters go straight to the tokenizer's model; all other new parts of a
text are encoded in one call, with a special token between them.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

# White space as the tokenizers see it: Python's \s also counts the separators \x1c to \x1f.
_SPACE, _INK = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"

#: How texts are cut into chunks.  LEADING_SPACE is for byte-level tokenizers that keep white
#: space and attach one space to the next word; BARE_WORDS for those that drop white space.
LEADING_SPACE = rf" ?{_INK}+|{_SPACE}+(?!{_INK})|{_SPACE}+"
BARE_WORDS = rf"{_INK}+"

# Pre-tokens also end where letters or digits meet ASCII punctuation, but for an apostrophe before letters ('s).
# Only Latin letters are cut off: normalising others, and a dotted capital I, may leave a mark that joins the punctuation.
_PARTS = r" ?[^\W_]+(?<=[0-9A-Za-z\u00c0-\u024f])(?<!\u0130)(?=[!-/:-@\[-`{-~])| ?[!-&(-/:-@\[-`{-~]+(?=[^\W_])|.+"

# Latin letters, but for the dotted capital I, which becomes two characters in lower case.
_LATIN = "".join(c for c in map(chr, [*range(0x80), *range(0xC0, 0x250)]) if c.isalpha() and c != "\u0130")

#: Characters of distinct chunks in each of a worker's two caches.
CACHE_CHARS = 6_000_000


def spelling(tokenizer) -> dict[int, str] | None:
    """What a tokenizer's model gets for each Latin letter and for a space before a word, as a table for str.translate.

    None if the tokenizer cuts words of these letters or changes a letter depending on its neighbours."""
    def pre_tokens(text: str) -> list[str]:
        text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        return [p for p, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)] if tokenizer.pre_tokenizer else []

    table = {ord(c): "".join(pre_tokens(c)) for c in " " + _LATIN}
    words = [_LATIN, f" {_LATIN[::-1]}"]  # either way, small letters meet capitals
    return table if all(pre_tokens(w) == [w.translate(table)] for w in words) else None


class ChunkEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens added."""

    def __init__(self, tokenizer_json: str, chunk: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        added = self._tokenizer.get_added_tokens_decoder()
        self._special = [t.content for t in added.values()]
        self._between = next(((i, t.content) for i, t in added.items() if t.special and not (t.lstrip or t.rstrip or t.single_word)), None)
        self._split, self._parts = re.compile(chunk).findall, re.compile(_PARTS, re.DOTALL).findall
        if chunk == BARE_WORDS:  # str.split does the same faster, but for the separators
            search, separators = self._split, re.compile(r"[\x1c-\x1f]").search
            self._split = lambda text: search(text) if separators(text) else text.split()
        self._spelling, self._model = spelling(self._tokenizer), self._tokenizer.model
        self._is_word = re.compile(f" ?[{_LATIN}]+").fullmatch if self._spelling else lambda part: None
        self._ids: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}  # chunks move back from here when met again; the rest is forgotten
        self._held = 0

    def _encode(self, texts: list[str]) -> list[bytes]:
        import numpy as np

        if self._between is None or len(texts) < 2:
            return [np.asarray(e.ids, "<u4").tobytes() for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        token, text = self._between
        ids = np.asarray(self._tokenizer.encode_batch_fast([text.join(texts)], add_special_tokens=False)[0].ids, "<u4")
        ends, packed = (4 * np.flatnonzero(ids == token)).tolist(), ids.tobytes()
        return [packed[start:end] for start, end in zip([0, *(e + 4 for e in ends)], [*ends, len(packed)])]

    def _look_up(self, chunks: set[str]) -> list[str]:
        """Store the ids of those chunks that are words or were in use before; returns the others."""
        ids, older, others, tokenize, table = self._ids, self._older, [], self._model.tokenize, self._spelling
        for chunk in chunks:
            if (known := older.get(chunk)) is not None:
                ids[chunk] = known
            elif self._is_word(chunk):
                found = [t.id for t in tokenize(chunk.translate(table))]
                ids[chunk] = struct.pack(f"<{len(found)}I", *found)
            else:
                others.append(chunk)
        self._held += sum(map(len, chunks))
        return others

    def _learn(self, chunks: set[str]) -> None:
        """Store the ids of chunks that are not in use, of which parts may be."""
        ids, cut = self._ids, {c: self._parts(c) for c in self._look_up(chunks)}
        if new := self._look_up({p for parts in cut.values() for p in parts}.difference(ids)):
            ids.update(zip(new, self._encode(new)))
        for chunk, parts in cut.items():
            ids[chunk] = b"".join([ids[p] for p in parts])

    def encode(self, text: str | None) -> bytes:
        """The ids of one text; a null text counts as empty."""
        if not text:
            return b""
        if any(s in text for s in self._special):  # a special token's neighbours are cut differently
            return self._encode([text])[0]
        if self._held > CACHE_CHARS:
            self._ids, self._older, self._held = {}, self._ids, 0
        chunks, ids = self._split(text), self._ids
        found = list(map(ids.get, chunks))
        if None in found:
            self._learn({c for c, known in zip(chunks, found) if known is None})
            found = [ids[c] if known is None else known for c, known in zip(chunks, found)]
        return b"".join(found)


@lru_cache(maxsize=2)
def chunk_encoder(tokenizer_json: str, chunk: str) -> ChunkEncoder:
    """One encoder per worker process, kept between its tasks."""
    return ChunkEncoder(tokenizer_json, chunk)


def read_tokenizer(path: str) -> str:
    """A tokenizer file's JSON (a few MB), to be sent along with the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()
