"""Personal data against regular expressions over whole texts. All addresses and numbers are made up."""

import random
import re

from churnscope.llm import personal_data
from churnscope.llm.frames import read_documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, text):
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(digits[::-1])]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain_spans(text):
    found = [(m.start(), m.end(), kind) for kind, pattern in PATTERNS.items()
             for m in re.finditer(pattern, text) if valid(kind, m[0])]
    return sorted(found, key=lambda s: (s[0], list(PATTERNS).index(s[2])))


def base(text):
    return [s for s in personal_data.personal_spans(text) if s[2] in PATTERNS]


def test_random_texts_match_the_patterns():
    draw = random.Random(5)
    pieces = [*"@@..+-- ()09871%é\n", "a", "b.c", "255", "1.2.3.4", "@x.y", "+1 (23", "4111 1111 1111 1111", "4111111111111111", "²", "٣"]
    for _ in range(30_000):
        text = "".join(draw.choices(pieces, k=draw.randint(1, 25)))
        assert base(text) == plain_spans(text), repr(text)


def test_documents_match_the_patterns(spark, sf_small):
    docs = read_documents(spark, sf_small)
    plain = {r.doc_id: [sum(s[2] == kind for s in plain_spans(r.text)) for kind in PATTERNS] for r in docs.collect()}
    found = personal_data.find_personal_data(docs).collect()
    assert {r.doc_id: [r.n_email, r.n_ip, r.n_card, r.n_phone] for r in found} == plain
    assert sum(map(sum, plain.values())) > 10


def test_cued_kinds():
    text = "see ftp://jo:pw1@host.example and account no. 12-345678, Account: blue, account 1234"
    spans = [(text[a:b], kind) for a, b, kind in personal_data.personal_spans(text)]
    assert ("jo:pw1", "login") in spans and ("12-345678", "account") in spans
    assert [kind for _, kind in spans].count("account") == 1


def test_odd_rows(spark):
    rows = [(1, None, 1), (2, "", 2), (None, "a@b.cd " * 20000, 3), (2, "", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    assert sorted(r.n_email for r in personal_data.find_personal_data(docs).collect()) == [0, 0, 0, 20000]
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0
