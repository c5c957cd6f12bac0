"""Words of many texts at once, as positions in one byte buffer."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True


class Words:
    """The words of texts, lower-cased (A-Z): word i is ``data[starts[i]:ends[i]]``.

    The words of text t are those from ``first_word[t]`` to
    ``first_word[t + 1]``. With ``joined`` one space stands between
    neighbouring words, so a run of words is a slice too. White space is ASCII,
    so bytes of other characters are never taken for it. Null texts have no words.
    """

    def __init__(self, texts: pa.Array, joined: bool = False):
        texts = texts.fill_null("").cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        body = texts.buffers()[2]
        raw = np.frombuffer(body, dtype=np.uint8)[offsets[0]:offsets[-1]] if body is not None and len(texts) else np.empty(0, np.uint8)
        borders = offsets - offsets[0]
        # A closing space after every text keeps the last word of one apart from the first of the next.
        data = np.insert(LOWER[raw], borders[1:], 32)
        borders = borders + np.arange(len(borders))
        space = SPACE[data]
        before = np.concatenate([[True], space[:-1]]) if len(space) else space
        if joined:
            keep = ~space | ~before
            data = np.where(space, np.uint8(32), data)[keep]
            borders = np.concatenate([[0], np.cumsum(keep)])[borders]
            space = data == 32
            before = np.concatenate([[True], space[:-1]]) if len(space) else space
        self.data = data
        self.starts = np.flatnonzero(~space & before)
        self.ends = np.flatnonzero(space & ~before)
        self.first_word = np.searchsorted(self.starts, borders)

    def as_array(self) -> pa.Array:
        """All words as one Arrow array of binary values."""
        lengths = self.ends - self.starts
        kept = self.data[~SPACE[self.data]]
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        return pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(kept)])
