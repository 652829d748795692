"""Removal of repeated lines against a plain count over all lines."""

import random
from collections import defaultdict

from frothguard.llm import line_dedup

GAPS = " \t\n\x0b\x0c\r"


def line_key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(GAPS))


def plain_result(rows, least=5, shortest=40):
    found = defaultdict(list)
    for key, text in rows:
        for k in {line_key(line) for line in (text or "").split("\n")}:
            if len(k) >= shortest:
                found[k].append(key)
    keeper = {k: max((x for x in keys if x is not None), default=None) for k, keys in found.items() if len(keys) >= least}
    out = []
    for key, text in rows:
        lines = (text or "").split("\n")
        left = [x for x in lines if line_key(x) not in keeper or keeper[line_key(x)] == key]
        out.append((key, text if len(left) == len(lines) else "\n".join(left), len(lines), len(lines) - len(left)))
    return sorted(out, key=str)


def made_up_rows():
    rng = random.Random(8)
    shared = [f"Line {i} that a number of made up documents repeat " + "é" * rng.randrange(5) for i in range(12)]
    shared += ["x" * 39, "é" * 40, "É" * 40, "A" * 40, " " + "b" * 39]
    rows = []
    for i in range(160):
        lines = [rng.choice(["short", "", f"own line of document {i}, which no other one has", rng.choice(shared), rng.choice(shared).upper()]) for _ in range(rng.randrange(1, 9))]
        rows.append((i * 3, "\n".join(rng.choice(["", " ", "\t\r"]) + line + rng.choice(["", " \x0b"]) for line in lines)))
    everywhere = "this line is in more than every third of all the documents"
    rows += [(1000 + i, f"{everywhere}\nand {i}\n{everywhere}") for i in range(90)]
    return rows + [(5000, None), (5001, ""), (5002, "\n\n"), (None, shared[0]), (None, shared[0]), (7, rows[3][1]), (7, rows[4][1]), (7, rows[4][1])]


def test_lines_equal_a_plain_count(spark):
    rows = made_up_rows()
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = line_dedup.without_repeated_lines(spark, table).collect()
    assert sorted(map(tuple, got), key=str) == plain_result(rows)
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("line_runs")]


def test_lines_under_null_keys_only_and_clashing_columns(spark):
    rows = [(None, "a line of forty characters, or even more than that", 1, "k")] * 6
    table = spark.createDataFrame(rows, "id long, row string, n_lines int, keeper string")
    got = line_dedup.without_repeated_lines(spark, table, "id", "row")
    assert got.columns == ["id", "row", "keeper", "n_lines", "n_dropped"]
    assert {tuple(r) for r in got.collect()} == {(None, rows[0][1], "k", 1, 0)}
    assert line_dedup.without_repeated_lines(spark, table.limit(0), "id", "row").count() == 0
