"""Measures against a plain count, the binomial bound against exact sums, and the guarantee on made-up texts."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from frothguard.llm.quality_rules import binomial_tail, judge_quality, learn_cutoffs, with_text_measures


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_a_plain_count(spark):
    rng = random.Random(3)
    texts = [None, "", " \n ", "a b c d e a b c d e f", "x " * 40, "a\r\nb\n b\nb\n\n", "😀 ü\x0b* #"]
    texts += [" ".join(rng.choice(["a", "b", "c|", "d\n"]) for _ in range(rng.randrange(1, 200))) for _ in range(60)]
    texts.append(" ".join(str(rng.randrange(50)) for _ in range(30000)))
    table = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, measures string")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = with_text_measures(table).select("doc_id", *[f"measures.{n}" for n in names]).collect()
    for row in got:
        assert tuple(row)[1:] == plain_measures(texts[row.doc_id]), texts[row.doc_id]


def test_binomial_tail_is_exact(spark):
    cases = [(0, 1), (0, 900), (3, 500), (9, 1000), (1, 30), (20, 100), (900, 100000), (0, 0)]
    exact = lambda r, n, p: sum(math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log(1 - p)) for i in range(r + 1))
    table = spark.createDataFrame(cases, "r long, n long").withColumn("p", binomial_tail(F.col("r"), F.col("n"), 0.01))
    for row in table.collect():
        expected = exact(row.r, row.n, 0.01) if row.r < row.n * 0.01 else 1.0
        assert math.isclose(row.p, expected, rel_tol=1e-8), row


def test_cutoffs_spare_good_texts_and_reject_junk(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    good = lambda: " ".join(word() for _ in range(30))
    junk = lambda: " ".join(word() + "***" for _ in range(30))
    rows = [(i, good() if i % 4 else junk(), "aa" if i < 9000 else None) for i in range(9040)] + [(None, good(), "bb")]
    labels = [(i, int(i % 4 > 0)) for i in range(9040)] + [(1, None), (None, 1)]
    measured = with_text_measures(spark.createDataFrame(rows, "doc_id long, text string, lang string")).cache()
    cutoffs = learn_cutoffs(measured, spark.createDataFrame(labels, "doc_id long, quality int"))
    assert [r.stratum for r in cutoffs.collect()] == ["aa"]
    got = {r.doc_id: r.kept for r in judge_quality(measured, cutoffs).collect()}
    assert len(got) == 9041 and got[None]
    assert all(got[i] == bool(i % 4) for i in range(9000)) and all(got[i] for i in range(9000, 9040))
    without = judge_quality(measured, cutoffs.limit(0))
    assert without.where("kept").count() == 9041
    assert judge_quality(measured.limit(0), cutoffs).count() == 0
    measured.unpersist()


def test_small_strata_have_cutoffs(spark):
    text = lambda i, sign: " ".join(f"word{sign}{i * k}" for k in range(1, 30))
    rows = [(i, text(i + 1, ""), f"l{i % 4}") for i in range(4 * 71)] + [(1000 + i, text(i + 1, "|*|"), f"l{i}") for i in range(4)]
    measured = with_text_measures(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, *_ in rows], "doc_id long, quality int")
    got = {r.doc_id: r.kept for r in judge_quality(measured, learn_cutoffs(measured, labels)).collect()}
    assert got == {i: i < 1000 for i, *_ in rows}


def test_clashing_names_keep_their_values(spark):
    names = ["_words", "_ids", "_lines", "_counts", "_own", "_stratum", "_cutoffs", "a.b"]
    rows = spark.createDataFrame([(1, "one two", "aa", *names)], ["doc_id", "text", "lang", *names])
    measured = with_text_measures(rows)
    cutoffs = learn_cutoffs(measured, spark.createDataFrame([(1, 1)], "doc_id long, quality int"))
    got = judge_quality(measured, cutoffs)
    assert got.columns == [*rows.columns, "measures", "base_failed", "kept"]
    row = got.first()
    assert [row[n] for n in names] == names and row.measures.n_words == 2 and row.base_failed and not row.kept
