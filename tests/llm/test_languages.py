"""Language shares on made-up words: held-out accuracy, mixtures and odd rows."""

import random

from pyspark.sql import functions as F

from frothguard.llm.languages import add_language_shares, keep_known_languages, learn_languages

SYLLABLES = {"aa": ["the", "ing", "ou", "sh"], "bb": ["ein", "sch", "ü", "tz"], "cc": ["eau", "é", "que", "oi"]}


def words(rng, lang, count):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(count))


def test_accuracy_mixtures_and_odd_rows(spark):
    rng = random.Random(2)
    train = spark.createDataFrame([(words(rng, l, 40), l) for l in SYLLABLES for _ in range(30)] + [(None, "aa"), ("x", None)], "text string, lang string")
    model = learn_languages(train)
    assert model.names == ("aa", "bb", "cc")
    rows = [(i, words(rng, l, 12), l) for i, l in enumerate(list(SYLLABLES) * 30)]
    mixed = words(rng, "aa", 60) + " " + words(rng, "bb", 30)
    odd = [(100, None, None), (101, "", None), (102, "12 !? 3", None), (103, mixed, None), (None, words(rng, "cc", 3000), "cc")]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, score string")
    got = {r.doc_id: r for r in add_language_shares(table, model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows)
    assert [(got[i].lang_pred, got[i].score) for i in (100, 101, 102)] == [("und", 0.0)] * 3
    assert set(got[103].lang_shares) == {"aa", "bb"} and abs(got[103].lang_shares["aa"] - 2 / 3) < 0.05
    assert got[None].lang_pred == "cc" and set(got[None].lang_shares) == {"cc"} and got[None].text
    assert add_language_shares(table.limit(0), model).count() == 0
    empty = learn_languages(train.limit(0))
    assert {r.lang_pred for r in add_language_shares(table, empty).collect()} == {"und"}


def test_stage_keeps_clean_texts_and_all_without_any_language(spark):
    english, german = "the cat sat on the mat with another cat", "der Hund und die Katze sind im Haus"
    rows = [(1, english, "en"), (1, english, "en"), (2, german, "de"), (3, None, "en"), (4, "", None), (None, german, None), (5, "12 34 !", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [1, 1, 2, None]
    unnamed = docs.withColumn("lang", F.lit(None).cast("string"))
    assert keep_known_languages(spark, unnamed, "").count() == len(rows)
