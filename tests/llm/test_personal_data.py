"""Personal data in made-up texts, compared with the patterns as written."""

import random
import re

from placeweave.llm import personal_data

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def digits(text):
    return [int(c) for c in text if c.isdigit()]


def is_card(text):
    found = digits(text)[::-1]
    total = sum(found[::2]) + sum(sum(divmod(2 * d, 10)) for d in found[1::2])
    return 14 <= len(found) <= 19 and total % 10 == 0


CHECKS = [
    (EMAIL, lambda t: True), (IP, lambda t: all(int(p) <= 255 for p in t.split("."))),
    (CARD, is_card), (PHONE, lambda t: 10 <= len(digits(t)) <= 15),
]


def test_entities_are_those_of_the_patterns():
    pick = random.Random(6)
    pieces = ["a", "x.y", "@", "@b.c", ".", "-", " ", "+", "(", ")", "1", "23", "255", "256", "0", "4111 1111 1111 1111", "+1 555 123", "é", "_", "%"]
    found = 0
    for _ in range(20000):
        text = "".join(pick.choice(pieces) for _ in range(pick.randrange(14)))
        expected = sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(CHECKS) for m in p.finditer(text) if ok(m[0]))
        assert personal_data.entity_spans(text) == expected, text
        found += len(expected)
    assert found > 5000


def test_whole_texts_are_sanitised(spark):
    near = [(k, f"number{'abc'[k]} zorblax reach me at ann@x.example {'pqr'[k]}") for k in range(3)]
    rows = [*near, (9, "ask zorblax today"), (9, "ask zorblax today"), (10, None), (11, ""), (12, "call +1 555 123 4567 é")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, spans string")
    got = sorted(((r["doc_id"], r["text"]) for r in personal_data.sanitise_texts(docs).collect()), key=repr)
    assert len(got) == len(rows) and not any("ann@" in (text or "") for _, text in got)
    assert [t for k, t in got if k == 9] == ["ask  today"] * 2 and dict(got)[10] is None and dict(got)[12] == "call [phone] é"


def test_entities_are_counted_by_kind(spark, tmp_folder):
    # Made-up addresses and numbers.
    rows = [(1, "a@b.example 1.2.3.4 5.6.7.8 9.9.9.9"), (2, "4111 1111 1111 1111 or c@d.example, e@f.example"), (3, "+1 555 123 4567"), (4, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_folder}/documents.parquet")
    got = personal_data.document_personal_data(spark, tmp_folder).select("doc_id", "n_email", "n_ip", "n_card", "n_phone")
    assert sorted(map(tuple, got.collect())) == [(1, 1, 3, 0, 0), (2, 2, 0, 1, 0), (3, 0, 0, 0, 1), (4, 0, 0, 0, 0)]
