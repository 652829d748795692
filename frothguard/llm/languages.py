"""Language shares of each text by expectation-maximisation over character n-gram likelihoods.

Every word of a text is taken to come from one of the learned languages. EM estimates the share of
each language; the set of languages is then the one with the best likelihood after a penalty for
each language in it. Short borrowings therefore don't count as a second language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frothguard.llm.shingles import utf8_buffers
from frothguard.llm.storage import sliced

BUCKETS = 1 << 16
GRAM = 4
SMOOTHING = 0.5
ROUNDS = 8
PENALTY = 2.0  # per further language, times the logarithm of the number of words
UNKNOWN = "und"

# ASCII bytes other than letters count as one kind of gap; bytes of other scripts count as letters.
GRAM_CODES = np.zeros(256, dtype=np.uint32)
GRAM_CODES[97:123] = np.arange(1, 27)
GRAM_CODES[65:91] = np.arange(1, 27)
GRAM_CODES[128:] = np.arange(27, 155)


@dataclass(frozen=True)
class LanguageModel:
    """Logarithmic n-gram probabilities: a row per hashed n-gram, a column per language."""

    names: tuple[str, ...]
    logs: np.ndarray


def gram_buckets(codes: np.ndarray) -> np.ndarray:
    """A bucket for the n-gram that starts at each byte; the last ones run into the end."""
    joined = np.zeros(len(codes), dtype=np.uint32)
    padded = np.concatenate([codes, np.zeros(GRAM, dtype=np.uint32)])
    for k in range(GRAM):
        joined = joined * np.uint32(0x01000193) + padded[k : k + len(codes)] * np.uint32(0x9E3779B1)
    return (joined >> np.uint32(16)).astype(np.int64)


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per language and n-gram bucket met in the task."""
    totals: dict[str, np.ndarray] = {}
    for batch in sliced(batches, "text"):
        data, offsets = utf8_buffers(batch.column("text"))
        codes = GRAM_CODES[data]
        buckets = gram_buckets(codes)
        names, code = np.unique(np.array(batch.column("lang").to_pylist(), dtype=object), return_inverse=True)
        owner = np.repeat(code, np.diff(offsets))
        for k, name in enumerate(names):
            seen = np.bincount(buckets[(owner == k) & (codes > 0)], minlength=BUCKETS)
            totals[name] = totals.get(name, 0) + seen
    for name, seen in totals.items():
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(at), pa.string()), "bucket": at, "n": seen[at]})


def learn_languages(documents: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count n-grams of every text with a language; the model has a fixed size per language."""
    rows = documents.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    counts = rows.mapInArrow(count_grams, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    found: dict[str, np.ndarray] = {}
    for row in counts.toLocalIterator():
        found.setdefault(row.lang, np.zeros(BUCKETS))[row.bucket] = row.n
    names = tuple(sorted(found))
    table = np.array([found[n] for n in names]).reshape(len(names), BUCKETS).T + SMOOTHING
    return LanguageModel(names, np.log(table / table.sum(axis=0)).astype(np.float32))


def shares(likely: np.ndarray, text: np.ndarray, start: np.ndarray, share: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """EM over words: new shares of each text and the logarithm of its likelihood."""
    words = np.diff(np.append(start, len(text)))[:, None]
    for _ in range(rounds):
        part = likely * share[text]
        total = part.sum(axis=1)
        part /= total[:, None]
        share = np.add.reduceat(part, start) / words
    return share, np.add.reduceat(np.log((likely * share[text]).sum(axis=1)), start)


def language_sets(data: np.ndarray, offsets: np.ndarray, model: LanguageModel) -> np.ndarray:
    """The share of each language in each text, 0 for languages outside its chosen set."""
    count, languages = len(offsets) - 1, len(model.names)
    out = np.zeros((count, languages))
    codes = GRAM_CODES[data]
    inside = codes > 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edge = offsets[:-1][np.diff(offsets) > 0]
    first[edge] = inside[edge]
    begin = np.flatnonzero(first)
    if not len(begin) or not languages:
        return out
    logs = model.logs[gram_buckets(codes)]
    logs[~inside] = 0
    logs = np.add.reduceat(logs, begin).astype(np.float64)
    likely = np.exp(np.maximum(logs - logs.max(axis=1, keepdims=True), -60.0))
    owner = np.searchsorted(offsets, begin, side="right") - 1
    texts, start = np.unique(owner, return_index=True)
    text = np.repeat(np.arange(len(texts)), np.diff(np.append(start, len(owner))))
    full, _ = shares(likely, text, start, np.full((len(texts), languages), 1 / languages), ROUNDS)
    order = np.argsort(-full, axis=1, kind="stable")
    rank = np.argsort(order, axis=1, kind="stable")
    words = np.diff(np.append(start, len(owner)))
    best, chosen = np.full(len(texts), -np.inf), np.zeros_like(full)
    for size in range(1, languages + 1):
        within = np.where(rank < size, np.maximum(full, 1e-9), 0)
        within, fit = shares(likely, text, start, within / within.sum(axis=1, keepdims=True), 2 if size > 1 else 0)
        fit = fit - PENALTY * size * np.log(words + 1)
        better = fit > best
        best[better], chosen[better] = fit[better], within[better]
        if not better.any():
            break
    out[texts] = chosen
    return out


FOUND = "lang_pred string, score double, lang_shares map<string, double>"


def predictor(model: LanguageModel) -> Callable:
    """A column function of a text and whether it has letters; only its result leaves the Python worker."""
    names = np.array([*model.names, UNKNOWN], dtype=object)

    @F.arrow_udf(FOUND)
    def predict(texts: pa.Array, letters: pa.Array) -> pa.Array:
        found = [np.zeros((0, len(model.names)))]
        for part in sliced(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text"):
            found.append(language_sets(*utf8_buffers(part.column("text")), model))
        share = np.concatenate(found)
        share[~np.array(letters.to_pylist(), dtype=bool)] = 0
        none = share.sum(axis=1) == 0
        top = np.where(none, len(model.names), share.argmax(axis=1) if len(model.names) else 0)
        parts = [[(names[k], float(row[k])) for k in np.argsort(-row, kind="stable") if row[k] > 0] for row in share]
        columns = [
            pa.array(names[top], pa.string()), pa.array(np.minimum(share.max(axis=1, initial=0), 1.0)),
            pa.array(parts, pa.map_(pa.string(), pa.float64())),
        ]
        return pa.StructArray.from_arrays(columns, names=["lang_pred", "score", "lang_shares"])

    return predict


def add_language_shares(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``documents`` with lang_pred, score (its share, 0 to 1) and lang_shares (the chosen set).

    Null texts, texts without a letter and every text under an empty model get ``und``, score 0
    and no shares. Equal shares go to the language that comes first in the alphabet. Columns that
    already have these names are replaced.
    """
    made = ("lang_pred", "score", "lang_shares")
    found = predictor(model)(F.col(text), F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))
    return documents.select(*[F.col(c) for c in documents.columns if c not in made], *[found[c].alias(c) for c in made])


def held_out(key: str = "doc_id") -> Column:
    """Marks a third of the documents by a checksum of their key; null keys are never held out."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document, learned from the documents that are not held out."""
    documents = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    model = learn_languages(documents.where(~held_out()))
    rows = documents.select("doc_id", held_out().alias("held_out"), "text")
    return add_language_shares(rows, model).drop("text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language or without one that makes up half of the text.

    Null and empty texts are dropped, repeated rows are kept or dropped alike. Where no document names
    its language there is nothing to learn from, and all are kept.
    """
    model = learn_languages(docs)
    if not model.names:
        return docs
    return add_language_shares(docs, model).where("lang_pred <> 'und' AND score >= 0.5").select(docs.columns)
