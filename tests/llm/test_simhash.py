"""SimHash groups against plain loops over every pair."""

import re

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from churnscope.llm import simhash
from churnscope.llm.frames import read_documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if not words:
        return 0
    width = min(3, len(words))
    hashes = [xxh64_intdigest(" ".join(words[i:i + width]), 42) for i in range(len(words) - width + 1)]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints, bits):
    ids = list(prints)
    group = {i: i for i in ids}
    for i in ids:
        for j in ids:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= bits and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


ODD = [None, "", "  \n", "One", "one two", "One two THREE", "a b c\x0b\x0cd  e\n", "Ä ä x y", "x " * 5000]


def test_fingerprints_match_a_plain_loop():
    found = simhash.text_fingerprints(pa.array(ODD))
    assert [int(x) for x in found] == [plain_fingerprint(t) for t in ODD]


@pytest.mark.parametrize("limit", [20_000, 1])
def test_groups_match_all_pairs(spark, limit):
    """Both ways of searching a group find every link, also where fingerprints form chains."""
    centre = 0x0123456789ABCDEF
    prints = [centre, centre ^ 1, centre ^ 3, centre ^ 7, centre ^ (1 << 63), 0, 1 << 62, ~0 & (1 << 64) - 1, centre ^ 0x1F000]
    rows = spark.createDataFrame([(simhash.as_long(p),) for p in prints], "fingerprint long")
    links = simhash.close_links(spark, rows, 2, group_fingerprints=limit)
    roots = {r.node: r.root for r in simhash.smallest_reachable(spark, links).collect()}
    found = {p: roots.get(simhash.as_long(p), simhash.as_long(p)) for p in prints}
    plain = plain_components(dict(enumerate(prints)), 2)
    assert all((found[prints[i]] == found[prints[j]]) == (plain[i] == plain[j]) for i in plain for j in plain)


def test_documents_match_all_pairs(spark, sf_small):
    docs = read_documents(spark, sf_small)
    prints = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    plain = plain_components(prints, 2)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_groups(spark, docs).collect()}
    assert found == {i: (f"{prints[i]:016x}", plain[i]) for i in prints}


def test_odd_rows(spark):
    """Null and empty texts share fingerprint 0, repeated rows stay, other columns do not clash."""
    rows = [(1, None, 1), (2, "", 1), (5, "a b c d", 2), (5, "a b c d", 2), (None, "A b c  d", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    found = sorted((r.doc_id or 0, r.component_id) for r in simhash.near_groups(spark, docs).collect())
    assert found == [(0, 5), (1, 1), (2, 1), (5, 5), (5, 5)]
    assert simhash.near_groups(spark, docs.limit(0)).count() == 0
