"""Byte-pair encoding that encodes a stretch of text once, however many documents share it.

A rolling hash of the last bytes cuts texts where their content says so, hence documents that
share a passage share its chunks wherever the passage stands.  A task encodes each different
chunk once.  Near the join of two chunks their tokens may differ from those of the whole text,
so the tokens around it are dropped and the text between two *anchors* is encoded again.  An
anchor is a place where every encoding of the text, whole or in part, starts a new token, so
from anchor to anchor both agree: before a space that a word follows, in any script, and
between a Chinese or Japanese letter and a comma or full stop.  If a chunk has no anchor, the
stretch to encode again grows by the next chunk, until it reaches one.

This holds for byte-level vocabularies whose words take the space before them, whose ids
follow the order of merges, without a prefix space and without special tokens that hold a space.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import cached_property

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from lakestar.llm.batches import TextFunction, add_text_columns

VOCABULARY = "byte_bpe_50k.json"
#: Chunks hold about so many bytes (a power of two).
CHUNK_BYTES = 1024
#: Bytes of text whose chunks a task remembers at a time.
KEPT_BYTES = 24 << 20
#: How byte-level vocabularies of this kind split a text into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space beyond ASCII (U+0085, U+00A0, U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F, U+3000).
WIDE_SPACE = rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80"
#: Letters from U+4E00 to U+8FFF and from U+3041 to U+307F, then one of U+3001, U+3002 and U+FF0C.
CLAUSE_END = rb"(?:(?<=\xe4[\xb8-\xbf][\x80-\xbf])|(?<=[\xe5-\xe8][\x80-\xbf]{2})|(?<=\xe3\x81[\x81-\xbf]))(?=\xe3\x80[\x81\x82]|\xef\xbc\x8c)"
ANCHOR = rb"(?:(?= [^\s])(?! (?:" + WIDE_SPACE + rb"))|" + CLAUSE_END + rb")"
FIRST_ANCHOR = re.compile(ANCHOR)
LAST_ANCHOR = re.compile(rb".*" + ANCHOR, re.DOTALL)
#: White space this long goes to an encoder that needs no stack for it.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{50000,}")


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def read_tokens(vocabulary: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ids of the ordinary tokens by their bytes, and of the special ones by their text.

    Byte-level vocabularies write a printable byte as itself and the others, in order, as the
    characters from U+0100 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
    content = json.loads(vocabulary)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    ordinary = {t: i for t, i in content["model"]["vocab"].items() if t not in special}
    return {bytes(byte_of[c] for c in token): i for token, i in ordinary.items()}, special


def cut_by_content(data: bytes, chunk_bytes: int = CHUNK_BYTES) -> list[int]:
    """Places where a hash of the 16 bytes before says to cut, with both ends."""
    values = np.frombuffer(data, dtype=np.uint8)
    rolling = (values.astype(np.uint32) + 1) * np.uint32(0x9E3779B1)
    rolling ^= rolling >> 15
    for width in (1, 2, 4, 8):
        if len(rolling) > width:
            rolling[width:] += rolling[:-width] * np.uint32(pow(0x85EBCA6B, width, 1 << 32))
    cuts = np.flatnonzero(rolling >> np.uint32(33 - chunk_bytes.bit_length()) == 0) + 1
    cuts = cuts[cuts < len(data)]
    cuts = cuts[values[cuts] & 0xC0 != 0x80]  # not inside a character
    return [0, *cuts.tolist(), len(data)]


class ChunkEncoder:
    """Encodes texts through chunks that it remembers."""

    def __init__(self, vocabulary: str, chunk_bytes: int = CHUNK_BYTES):
        self.vocabulary = vocabulary
        ordinary, special = read_tokens(vocabulary)
        self.encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ordinary, special_tokens=special)
        by_id = {i: b for b, i in ordinary.items()} | {i: t.encode() for t, i in special.items()}
        self.bytes_of = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self.lengths = np.array([len(b) for b in self.bytes_of])
        self.chunk_bytes = chunk_bytes
        self.known: dict[bytes, tuple] = {}
        self.kept = 0

    def _encode(self, texts: list[bytes]) -> list[list[int]]:
        return [self._encode_one(t.decode()) for t in texts]

    def _encode_one(self, text: str) -> list[int]:
        ids: list[int] = []
        at = 0
        for space in LONG_SPACE.finditer(text) if len(text) >= 50_000 else ():
            # The last of it belongs to the word behind.
            end = space.end() - (space.end() < len(text))
            ids += self.encoding.encode(text[at : space.start()], allowed_special="all")
            ids += self.plain.encode(text[space.start() : end], add_special_tokens=False).ids
            at = end
        return ids + self.encoding.encode(text[at:], allowed_special="all")

    @cached_property
    def plain(self) -> Tokenizer:
        return Tokenizer.from_str(self.vocabulary)

    def _learn(self, chunks: list[bytes]) -> None:
        """Keep for each chunk: head up to the first anchor, ids between the anchors, tail."""
        if self.kept > KEPT_BYTES:
            self.known.clear()
            self.kept = 0
        anchored = []
        for chunk in chunks:
            first = FIRST_ANCHOR.search(chunk)
            if first:
                anchored.append((chunk, first.end(), LAST_ANCHOR.match(chunk).end()))
            else:
                self.known[chunk] = (chunk, None, b"")
        for (chunk, first, last), ids in zip(anchored, self._encode([c for c, _, _ in anchored]), strict=True):
            ends = np.cumsum(self.lengths[ids])
            middle = ids[np.searchsorted(ends, first, "right") : np.searchsorted(ends, last, "right")]
            self.known[chunk] = (chunk[:first], np.array(middle, dtype=np.int32), chunk[last:])
        self.kept += sum(map(len, chunks))

    def encode(self, texts: list[bytes]) -> list[list[int]]:
        """The token ids of each text."""
        cut = []
        for text in texts:
            at = cut_by_content(text, self.chunk_bytes) if text else [0]
            cut.append([text[a:b] for a, b in zip(at, at[1:], strict=False)])
        # A new table may start at any call, so this call's chunks are looked up in its own view.
        wanted = dict.fromkeys(chunk for chunks in cut for chunk in chunks)
        have = {chunk: self.known[chunk] for chunk in wanted if chunk in self.known}
        new = [chunk for chunk in wanted if chunk not in have]
        self._learn(new)
        have |= {chunk: self.known[chunk] for chunk in new}
        joins: dict[bytes, int] = {}
        plans = []
        for chunks in cut:
            plan, open_text = [], []
            for chunk in chunks:
                head, middle, tail = have[chunk]
                open_text.append(head)
                if middle is not None:
                    plan += [joins.setdefault(b"".join(open_text), len(joins)), middle]
                    open_text = [tail]
            plans.append([*plan, joins.setdefault(b"".join(open_text), len(joins))])
        encoded = self._encode(list(joins))
        out = []
        for plan in plans:
            ids: list[int] = []
            for part in plan:
                ids += encoded[part] if isinstance(part, int) else part.tolist()
            out.append(ids)
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of token ids, special tokens included; broken characters become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode(errors="replace")


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def _coder(vocabulary: str, results: Callable[[ChunkEncoder, list], dict]) -> Callable[[], TextFunction]:
    def start() -> TextFunction:
        coder = ChunkEncoder(vocabulary)
        return lambda texts: results(coder, coder.encode([(t or "").encode() for t in texts]))

    return start


def encode_texts(df: DataFrame, vocabulary: str | None = None, text: str = "text") -> DataFrame:
    """``df`` with ``token_ids`` (array of int) of each whole text; a null text counts as empty.

    ``vocabulary`` is a tokenizer file; its content is sent to the tasks.
    """
    source = read_vocabulary(vocabulary or default_vocabulary())
    return add_text_columns(df, text, "token_ids array<int>", _coder(source, lambda _, ids: {"token_ids": ids}))


def encode_and_decode(
    df: DataFrame, digest: Callable[[ChunkEncoder, list], dict], added: str,
    vocabulary: str | None = None, text: str = "text",
) -> DataFrame:
    """``df`` with columns that ``digest`` makes, inside the task, of the coder and all token ids.

    For results that are much smaller than the ids themselves.
    """
    return add_text_columns(df, text, added, _coder(read_vocabulary(vocabulary or default_vocabulary()), digest))
