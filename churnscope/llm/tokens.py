"""Subword ids of texts, with each distinct word encoded once per worker.

Byte-level BPE never merges across the space before a word, so a text can be
cut there and its ids are the ids of the parts in a row. Most parts repeat, so
workers remember the ids of the parts they have seen.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

RANKS_FILE = "byte_bpe_50k.tiktoken"
# How the vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A cut is safe before a single space that a visible character follows.
SAFE_CUT = re.compile(r"(?= \S)")
UNUSUAL_SPACE = re.compile(r"  | [^\S ]| \Z")
# Parts remembered per worker, about 150 bytes each.
REMEMBERED = 1_000_000
# Characters handled at once, which bounds a worker's memory.
BATCH_CHARS = 4_000_000


def read_ranks(path: str) -> list[tuple[str, int]]:
    """The vocabulary's byte strings, base64 coded, and their ids."""
    with open(path) as lines:
        return [(part, int(number)) for part, number in map(str.split, lines)]


def tokenizer_folder() -> str:
    """The folder of vocabulary files, from the environment variable TOKENIZER_DIR."""
    return os.environ["TOKENIZER_DIR"]


class Encoder:
    """Turns texts into little-endian unsigned ids of ``width`` bytes; special-token strings are ordinary text."""

    def __init__(self, ranks: list[tuple[str, int]], width: int = 4):
        import tiktoken
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, special_tokens={},
                                          mergeable_ranks={base64.b64decode(part): number for part, number in ranks})
        self.width = width
        self.seen: dict[str, bytes] = {}

    def part(self, text: str) -> bytes:
        found = self.seen.get(text)
        if found is None:
            if len(self.seen) >= REMEMBERED:
                self.seen.clear()
            ids = self.encoding.encode_ordinary(text)
            found = b"".join([i.to_bytes(self.width, "little") for i in ids])
            if len(text) < 64:
                self.seen[text] = found
        return found

    def text(self, text: str) -> bytes:
        """The ids of a whole text."""
        if UNUSUAL_SPACE.search(text):
            parts = SAFE_CUT.split(text)
        else:
            first, *rest = text.split(" ")
            parts = [first, *[" " + word for word in rest]]
        seen = self.seen
        try:
            return b"".join([seen[part] for part in parts])
        except KeyError:
            return b"".join([self.part(part) for part in parts])


def pieces_of_batches(batches: Iterator[pa.RecordBatch], text_column: str = "text",
                      chars: int = BATCH_CHARS) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``chars`` bytes of text, or one longer text."""
    for batch in batches:
        start, held = 0, 0
        sizes = pc.binary_length(batch.column(text_column)).fill_null(0).to_pylist()
        for row, size in enumerate(sizes):
            if held + size > chars and row > start:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if batch.num_rows > start:
            yield batch.slice(start)
