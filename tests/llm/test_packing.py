"""Packing: an exact round trip from sequences back to the ids of every text."""

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from churnscope.llm import packing


def test_sequences_hold_every_text(spark):
    texts = [None, "", " ", "One  two\n\nthree's", "Ä 中文  x", "many words " * 3000, "text <|endoftext|> more", "<|endoftext|><|endoftext|>"] + [f"document {i} " * (i % 40) for i in range(300)]
    docs = spark.createDataFrame([(i, text, i) for i, text in enumerate(texts)], "doc_id long, text string, piece long")
    found = packing.packed_pieces(spark, docs).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sorted(pieces) == list(range(len(texts)))
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(-(-len(ids) // 2048))) and all(r.length == 2048 for r in own[1:])
        assert [r.start for r in own] == [sum(r.length for r in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) == len(ids)
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own)
    for places in sequences.values():
        places.sort()
        assert [offset for offset, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 2048
    assert len(sequences) <= 1.02 * sum(r.length for r in found) / 2048 + 1


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    assert packing.packed_pieces(spark, docs).count() == 3
    assert packing.packed_pieces(spark, docs.limit(0)).count() == 0
