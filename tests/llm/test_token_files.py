"""Token counts of flat files against the encoder, with blocks far smaller than documents."""

from churnscope.llm import token_files
from churnscope.llm.frames import read_documents
from churnscope.llm.tokens import RANKS_FILE, Encoder, read_ranks, tokenizer_folder


def test_counts_match_the_encoder(spark, sf_small):
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-2, ""), (None, "a b")], "doc_id long, text string")
    docs = read_documents(spark, sf_small).select("doc_id", "text").union(odd)
    encoder = Encoder(read_ranks(f"{tokenizer_folder()}/{RANKS_FILE}"), width=2)
    expected = sorted((r.doc_id or 0, len(encoder.text(r.text or "")) // 2) for r in docs.collect())
    blocks, order = token_files.write_token_blocks(spark, docs, block_ids=97)
    found = order.join(token_files.count_document_tokens(blocks), ["file", "ordinal"]).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in found) == expected
    assert token_files.token_counts(spark, docs.limit(0)).count() == 0
