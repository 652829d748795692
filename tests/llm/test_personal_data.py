"""Proven spans against a plain search, and loosely written ones, on made-up personal data."""

import random
import re

from frothguard.llm.personal_data import find_personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    return {"email": True, "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def plain_spans(text):
    return [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text or "") if valid(k, m[0])]


def test_proven_spans_equal_a_plain_search(spark):
    rng = random.Random(4)
    parts = ["a.b@c.de", "x@y.org_z@w.net", "@", "1.2.3.4", "1.2.3.4.5.6.7.8", "300.1.1.1", "4111 1111-1111 1111", "4111111111111112",
             "+1 (743) 555-3824", "+49", "é😀", "12", " ", " ", "word", "-", ".", "000.1.02.3", "\n"]
    texts = [None, "", "0" * 20000, "a" * 30000 + "@b.c", "1 " * 5000, "a@b.cc " * 700]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 40))) for _ in range(300)]
    table = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)] + [(None, "a@b.cc", None, None)], "doc_id long, text string, spans string, proven int")
    rows = find_personal_data(spark, table).collect()
    assert all(r.proven == r.doc_id for r in rows)
    got = {r.doc_id: r.spans for r in rows}
    assert len(got) == len(texts) + 1
    for i, text in enumerate(texts):
        base = [(s.kind, s.start, s.end) for s in got[i] if s.kind != "other"]
        assert base == plain_spans(text), text[:300]
        assert all(text[s.start : s.end] == s.value for s in got[i])
    assert find_personal_data(spark, table.limit(0)).count() == 0


def test_loosely_written_spans_are_reported(spark):
    # made-up people and numbers
    rng = random.Random(5)
    number = lambda: f"({rng.randrange(200, 999)}) 555-{rng.randrange(10**4):04}"
    texts = [f"we saw it and wrote +1 {number()} on the wall, then user{i}.x@mail{i % 7}.example.com by the door" for i in range(600)]
    texts += [f"it came with order {rng.randrange(10**9, 10**10)} by post" for _ in range(200)]
    asked = {
        "you can reach them at (509) 555-1234 all day": ["(509) 555-1234"],
        "or write to jane (at) example (dot) org today": ["jane (at) example (dot) org"],
        "write to jane (at) example (dot) org or call us at (509) 555-1234 today": ["jane (at) example (dot) org", "(509) 555-1234"],
        "it came with order 5095551234 by post": [],
        "on 2024-05-12 there were 12345678 of them": [],
        "we had lunch @ noon. then we left": [],
    }
    rows = spark.createDataFrame(list(enumerate([*texts, *asked])), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in find_personal_data(spark, rows).collect()}
    for i, (text, values) in enumerate(asked.items(), len(texts)):
        assert [s.value for s in got[i]] == values, text
