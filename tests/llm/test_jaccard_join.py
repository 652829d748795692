"""The shingle join against a comparison of all pairs, and components against a plain search."""

import random
from pathlib import Path

from frothguard.llm import jaccard_join
from frothguard.llm.components import connected_components
from frothguard.llm.storage import Scratch


def plain_components(links, nodes):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for gap in "\t\n\x0b\x0c\r":
        words = words.replace(gap, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def made_up_texts():
    rng = random.Random(5)
    word = lambda: rng.choice("abcdefgh") + rng.choice("klmnop") + str(rng.randrange(30))
    line = " ".join(word() for _ in range(14))
    texts = [None, "", " \n\t", "One", "one", "one two three", "a b c d e", "ümlaut x y", "A B C D E"]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([6, 9, 15, 30, 90, 250]))]
        for _ in range(rng.randrange(1, 14)):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(copy) // 20 + 1)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy) + ("\n" + line if rng.random() < 0.4 else ""))
    return texts + texts[20:25]


def test_components_equal_all_pairs(spark, monkeypatch):
    texts = made_up_texts()
    sets = [shingles(t) for t in texts]
    links = [
        (i, j) for i in range(len(sets)) for j in range(i)
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])
    ]
    expected = plain_components(links, range(len(texts)))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for limits in ({}, {"LONG_LIST": 3, "BLOCK": 4}, {"KEY_COST": 0, "LONG_LIST": 2}):
        for name, value in limits.items():
            monkeypatch.setattr(jaccard_join, name, value)
        got = {r.doc_id: r for r in jaccard_join.similar_text_components(spark, rows).collect()}
        assert {k: r.component_id for k, r in got.items()} == expected
        assert [got[i].n_shingles for i in range(len(sets))] == [len(s) for s in sets]


def test_null_keys_repeated_rows_and_clashing_columns(spark):
    rows = [(None, "x y z", 1, "k"), (4, "x y z", 2, "k"), (4, "x y z", 2, "k"), (7, None, None, None), (None, None, 3, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, set_id long, root string")
    got = sorted(map(tuple, jaccard_join.similar_text_components(spark, table).collect()), key=str)
    assert got == sorted([(None, 1, 4), (4, 1, 4), (4, 1, 4), (7, 0, 7), (None, 0, None)], key=str)
    assert jaccard_join.similar_text_components(spark, table.limit(0)).count() == 0


def test_connected_components(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(500 + i, 501 + i) for i in range(40)] + [(9, None)]
    table = spark.createDataFrame(edges, "a long, b long")
    links = [e for e in edges if None not in e and e[0] != e[1]]
    nodes = {n for e in links for n in e}
    got = connected_components(spark, table, Scratch(spark, "test")).collect()
    assert len(got) == len(nodes)
    assert {r.node: r.root for r in got} == plain_components(links, nodes)


def test_unlike_texts_are_not_stored_as_whole_sets(spark):
    # made-up long texts that share one passage, and so lists, but are far from similar
    rng = random.Random(8)
    words = lambda count: " ".join(f"{rng.randrange(1 << 30):x}" for _ in range(count))
    passage = words(300)
    texts = [(i, f"{passage} {words(10_000)}") for i in range(40)]
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(root.glob("similar-texts-*"))
    got = jaccard_join.similar_text_components(spark, spark.createDataFrame(texts, "doc_id long, text string").repartition(2))
    assert all(r.component_id == r.doc_id for r in got.collect())
    (folder,) = set(root.glob("similar-texts-*")) - before
    assert sum(f.stat().st_size for f in folder.rglob("*.parquet") if f.is_file()) < 40 * 10_000 * 8 / 2
