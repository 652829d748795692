"""The manifest's roots and proofs against a plain tree over sorted rows."""

import random
from hashlib import sha256
from zlib import crc32

import pytest

from frothguard.llm import manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def record(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(leaves):
    """The root, and for each leaf the runs it stands in with its slot."""
    nodes, paths, owners = list(leaves), [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in owners[i]:
                    paths[leaf].append(([nodes[k] for k in run], i - run[0]))
        owners = [[leaf for i in run for leaf in owners[i]] for run in runs]
        nodes = [digest(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


def plain_proofs(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    leaf = lambda r, text=None: record(r[0], r[2], r[1], r[3], r[4] if text is None else text)
    for members in groups.values():
        members.sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
    trees = {g: plain_tree([leaf(r) for r in groups[g]]) for g in order}
    root, upper = plain_tree([trees[g][0] for g in order])
    out = []
    for g, above in zip(order, upper, strict=True):
        for r, path in zip(groups[g], trees[g][1], strict=True):
            node, others = leaf(r), []
            if r[0] is not None and r[4] is not None and crc32(str(r[0]).encode()) % 3 == 0:
                node = leaf(r, "".join(c.lower() if "A" <= c <= "Z" else c for c in r[4]))
            for run, slot in path + above:
                others += run[:slot] + run[slot + 1 :]
                node = digest(*run[:slot], node, *run[slot + 1 :])
            out.append((r[0], leaf(r), trees[g][0], root, digest(*others), node, node == root))
    return out


def made_up_rows(ids, langs):
    rng = random.Random(3)
    return [(i, rng.choice(langs), rng.choice(["web", None]), rng.choice([5, None]), rng.choice(["Ab É", "plain", "", None, f"Text {i}"])) for i in ids]


@pytest.mark.parametrize("ids, langs, range_bits", [
    (list(range(700)), ["en", "de", "é", None, ""], 2),
    ([3], ["en"], 12),
    ([-(2**63), -5, -1, 0, 63, 64, 2**40, 2**63 - 1, *range(5000, 5064)], ["en"], 12),
    ([1, 1, 1, 2, 2, None, None, None, None, 7] * 9, ["en", None], 12),
])
def test_proofs_equal_a_plain_tree(spark, tmp_path, monkeypatch, ids, langs, range_bits):
    monkeypatch.setattr(manifest, "RANGE_BITS", range_bits)
    monkeypatch.setattr(manifest, "CHUNK", 2)
    rows = made_up_rows(ids, langs)
    table = spark.createDataFrame(rows, "doc_id long, lang string, source string, n_chars long, text string")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    got = manifest.document_proofs(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(plain_proofs(rows), key=str)


def test_empty_table_and_clashing_columns(spark):
    rows = spark.createDataFrame([(1, "x", "a", 7, 8), (2, "x", "b", 7, 8)], "id long, part string, place string, root int, n int")
    got = manifest.dataset_manifest(spark, rows, "id", "part", "place")
    assert got.columns == ["id", "part", "place", "n", "subroot", "root", "path"]
    assert {r.root for r in got.collect()} == {digest("a", "b")}
    assert manifest.dataset_manifest(spark, rows.limit(0), "id", "part", "place").count() == 0
