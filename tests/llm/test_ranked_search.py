"""Ranked search against a plain scoring of every item and document."""

import math
import random
import re
from collections import Counter

from frothguard.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranking(items, documents, top):
    bags = [(key, Counter(plain_terms(text))) for key, text in documents]
    bags = [(key, bag, bag.total()) for key, bag in bags if bag]
    count, length = len(bags), sum(n for *_, n in bags)
    found = Counter(t for _, bag, _ in bags for t in bag)
    out = []
    for item, text in items:
        scores = []
        for key, bag, n in bags:
            m, score = 50 + (50 * n * count) // length, 0
            for t in set(plain_terms(text)):
                if t in bag:
                    w = math.floor(1000 * math.log((2 * count + 2) / (2 * found[t] + 1)))
                    score += w * (1_000_000_000 * bag[t] // (1000 * bag[t] + 20 * m))
            if score > 0:
                scores.append((-score, key is None, key or 0))
        out += [(item, rank, None if none else key, -s) for rank, (s, none, key) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=str)


def ranking(spark, items, documents, top):
    got = ranked_search.best_documents(
        spark, spark.createDataFrame(items, "item_id long, text string"),
        spark.createDataFrame(documents, "doc_id long, text string"), top,
    )
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(map(tuple, got.collect()), key=str)


def test_ranking_equals_plain_scores(spark, monkeypatch):
    rng = random.Random(11)
    words = [f"{a}{b}" for a in "abcdefghijklmnop" for b in ("x", "Y", "é", "7", "ñu", "ZZ")]
    rare_first = [1 / (i + 1) for i in range(len(words))]
    text = lambda n: rng.choice([" ", "-", "\n"]).join(rng.choices(words, rare_first, k=n))
    documents = [(i, text(rng.choice([1, 3, 20, 80, 400]))) for i in range(300)]
    documents += [(1000 + i, documents[7][1]) for i in range(40)]  # ties across blocks
    documents += [(5, "aX ay"), (5, "aX ay"), (None, "ax cé"), (None, None), (900, ""), (901, "?! \x00"), (902, "_a_x_")]
    items = [(i, text(12)) for i in range(9)] + [(3, "AX, bé!"), (50, None), (51, "..."), (52, "unheard"), (None, "ay"), (7, "ay"), (7, "ay")]
    rng.shuffle(documents)
    monkeypatch.setattr(ranked_search, "BLOCK", 64)
    monkeypatch.setattr(ranked_search, "BUNDLE", 4)
    monkeypatch.setattr(ranked_search, "PIECE", 50)
    for weights in ((6000, 4000, 2000), (3000, 1000)):
        monkeypatch.setattr(ranked_search, "OWNER_WEIGHTS", weights)
        assert ranking(spark, items, documents, 10) == plain_ranking(items, documents, 10)


def test_empty_tables(spark):
    assert ranking(spark, [], [(1, "a b")], 5) == []
    assert ranking(spark, [(1, "a b")], [], 5) == []
