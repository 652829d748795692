"""Exact ranked search of texts for many items at once, by pipelined term partitioning.

The terms that the items ask for are dealt out to owners, the rarest terms to the first. Bundles of
items visit one owner after the other, and carry for each block of documents a sparse set of
accumulators. An owner adds the integer contributions of its terms. A document is left out as soon
as all terms still to come could not lift it to the score that enough others have already reached,
so common terms rarely create accumulators, and the result stays exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frothguard.llm.jaccard_join import wanted_bits
from frothguard.llm.storage import Scratch, sliced

BLOCK = 4096  # documents that share one set of posting lists
BLOCK_BYTES = 64 << 20  # a block of long texts ends earlier
BUNDLE = 256  # items that travel together
PIECE = 1 << 20  # bytes of a text that are split into terms at once
OWNER_WEIGHTS = (6000, 4000, 2000)  # the least term weight of each owner but the last
FULL_PART = 1_000_000  # no term adds more than its weight times this

# Letters and digits stay, A-Z as a-z, and so do all bytes outside ASCII; the rest parts terms.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in order, a piece at a time."""
    text, at = text.translate(TERM_BYTES), 0
    while at < len(text):
        end = text.find(b" ", at + PIECE)
        end = end if end >= 0 else len(text)
        yield text[at:end].split()
        at = end


def item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per item and distinct term."""
    for batch in batches:
        found = [sorted({t for part in terms_of(text or b"") for t in part}) for text in batch.column("text").cast(pa.binary()).to_pylist()]
        at = np.repeat(np.arange(len(found)), [len(terms) for terms in found])
        yield pa.RecordBatch.from_pydict({
            "item": batch.column("item").take(pa.array(at)),
            "term": pa.array([t for terms in found for t in terms], pa.binary()).cast(pa.string()),
        })


class TermNumbers(dict):
    """Numbers the terms that may be asked for; all others are -1."""

    def __init__(self, wanted: np.ndarray) -> None:
        super().__init__()
        self.wanted, self.names = wanted, []

    def __missing__(self, term: bytes) -> int:
        code = crc32(term)
        asked = int(self.wanted[(code >> 6) % len(self.wanted)]) >> (code & 63) & 1
        self[term] = number = len(self.names) if asked else -1
        if asked:
            self.names.append(term)
        return number


class Block:
    """Postings of consecutive documents, until they are written as one list per term."""

    def __init__(self, wanted: np.ndarray) -> None:
        self.numbers, self.postings = TermNumbers(wanted), []
        self.keys, self.lengths, self.bytes = [], [], 0

    def add(self, key: object, text: bytes) -> None:
        terms, length = [np.zeros(0, np.int64)], 0
        for part in terms_of(text):
            numbers = np.fromiter(map(self.numbers.__getitem__, part), np.int64, len(part))
            terms.append(numbers[numbers >= 0])
            length += len(part)
        if length:
            term, times = np.unique(np.concatenate(terms), return_counts=True)
            self.postings.append((term, np.full(len(term), len(self.keys)), times))
            self.keys.append(key)
            self.lengths.append(length)
            self.bytes += len(text)

    def lists(self, block: int, key_type: pa.DataType) -> pa.RecordBatch:
        """A row per term with its documents, and one without a term that holds every key.

        Documents are numbered by ascending key, null keys last.
        """
        order = sorted(range(len(self.keys)), key=lambda i: (self.keys[i] is None, self.keys[i]) if self.keys[i] is not None else (True, 0))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        lengths = np.array(self.lengths)[order]
        term, document, times = (np.concatenate(parts) for parts in zip(*self.postings, strict=True))
        document = place[document]
        by_term = np.lexsort((document, term))
        term, document, times = term[by_term], document[by_term], times[by_term]
        starts = np.flatnonzero(np.diff(term, prepend=-1))
        ends = np.append(starts, len(term))
        with_keys = np.append(ends, len(term) + len(order))
        lists = lambda values: pa.ListArray.from_arrays(pa.array(with_keys, pa.int32()), pa.array(values, pa.int32()))
        no_keys = np.append(np.zeros(len(starts) + 1, np.int32), len(order))
        return pa.RecordBatch.from_pydict({
            "block": pa.array(np.full(len(starts) + 1, block)),
            "term": pa.array([self.numbers.names[t] for t in term[starts]] + [None], pa.binary()).cast(pa.string()),
            "docs": lists(np.append(document, np.arange(len(order)))),
            "times": lists(np.append(times, np.zeros(len(order), np.int64))),
            "lengths": lists(np.append(lengths[document], lengths)),
            "keys": pa.ListArray.from_arrays(pa.array(no_keys, pa.int32()), pa.array([self.keys[i] for i in order], key_type)),
        })


def index_blocks(wanted: np.ndarray) -> Callable:
    """A task that turns documents into blocks of posting lists for the wanted terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, block, key_type = TaskContext.get().partitionId() << 32, Block(wanted), pa.int64()
        for batch in sliced(batches, "text"):
            key_type = batch.column("key").type
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text").cast(pa.large_binary()).to_pylist(), strict=True):
                block.add(key, text or b"")
                if len(block.keys) == BLOCK or block.bytes > BLOCK_BYTES:
                    yield block.lists(number, key_type)
                    number, block = number + 1, Block(wanted)
        if block.keys:
            yield block.lists(number, key_type)

    return run


def add_terms(documents: int, length: int, top: int, last: bool) -> Callable:
    """One owner's work for a bundle and a block: add its terms, and keep the documents that can still win."""

    def run(carried: pa.Table, owned: pa.Table) -> pa.Table:
        rows = carried.to_pylist() if carried.num_rows else []
        limits = {r["item"]: (r["rest"], r["floor"]) for r in rows}
        sums: dict[int, np.ndarray] = {}
        ends = [int(owned.column("docs")[i].values.to_numpy()[-1]) for i in range(owned.num_rows)]
        size = 1 + max([*ends, *(r["docs"][-1] for r in rows if r["docs"])], default=-1)
        for r in rows:
            sums[r["item"]] = np.zeros(size, np.int64)
            sums[r["item"]][r["docs"]] = r["scores"]
        for i in range(owned.num_rows):
            docs, times, lengths = (owned.column(c)[i].values.to_numpy().astype(np.int64) for c in ("docs", "times", "lengths"))
            m = 50 + 50 * lengths * documents // length
            adds = owned.column("weight")[i].as_py() * (1_000_000_000 * times // (1000 * times + 20 * m))
            for r in owned.column("items")[i].as_py():
                if r["item"] not in sums:
                    sums[r["item"]] = np.zeros(size, np.int64)
                    limits[r["item"]] = (r["rest"], r["floor"])
                sums[r["item"]][docs] += adds
        out = {"item": [], "docs": [], "scores": [], "reached": []}
        for item, scores in sums.items():
            rest, floor = limits[item]
            docs = np.flatnonzero((scores > 0) & (scores + rest >= floor))
            scores = scores[docs]
            reached = int(np.partition(scores, -top)[-top]) if len(docs) >= top else 0
            if last and len(docs) > top:
                best = np.sort(np.lexsort((docs, -scores))[:top])
                docs, scores = docs[best], scores[best]
            if len(docs):
                for name, value in (("item", item), ("docs", docs), ("scores", scores), ("reached", reached)):
                    out[name].append(value)
        any_row = carried if carried.num_rows else owned
        same = lambda name: pa.array([any_row.column(name)[0].as_py()] * len(out["item"]), pa.int64())
        return pa.table({
            "bundle": same("bundle"), "block": same("block"), "item": pa.array(out["item"], pa.int64()),
            "docs": pa.array(out["docs"], pa.list_(pa.int32())), "scores": pa.array(out["scores"], pa.list_(pa.int64())),
            "reached": pa.array(out["reached"], pa.int64()),
        })

    return run


STATE = "bundle long, block long, item long, docs array<int>, scores array<long>, reached long"


def owner_of(weight: Column) -> Column:
    owner = F.lit(len(OWNER_WEIGHTS))
    for k, least in reversed(list(enumerate(OWNER_WEIGHTS))):
        owner = F.when(weight >= least, k).otherwise(owner)
    return owner


def best_documents(
    spark: SparkSession, items: DataFrame, documents: DataFrame, top: int = 50,
    item_key: str = "item_id", key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """(item_key, rank, key, score) of the ``top`` documents with the highest scores above 0 for each item.

    The score sums, over an item's distinct terms, the term's weight times a share that grows with its
    occurrences in a document and falls with the document's length, all in whole numbers. Equal scores go
    by ascending key, null keys last. Null and empty texts have no terms: such items get no rows, such
    documents are never found and don't count. Every row is an item or a document of its own, so repeated
    rows are ranked side by side. Other columns are not read.
    """
    scratch = Scratch(spark, "ranked-search")
    asked = scratch.keep(items.select(F.col(item_key).alias("item_key"), F.col(text).alias("text")).withColumn("item", F.monotonically_increasing_id()))
    terms = scratch.keep(asked.select("item", "text").mapInArrow(item_terms, "item long, term string"))
    wanted = wanted_bits(terms.select(F.crc32(F.col("term").cast("binary")).alias("set_id")))

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    index = scratch.keep(rows.mapInArrow(
        index_blocks(wanted), f"block long, term string, docs array<int>, times array<int>, lengths array<int>, keys array<{kind}>"
    ))
    directory, lists = index.where("term IS NULL"), index.where("term IS NOT NULL").drop("keys")
    add = lambda total, n: total + n
    counted, length = directory.agg(F.sum(F.size("docs")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), add))).first()

    found = lists.groupBy("term").agg(F.sum(F.size("docs")).alias("found"))
    weight = F.floor(1000 * F.log((2 * F.lit(counted or 0) + 2) / (2 * F.col("found") + 1)))
    bundles = -(-asked.count() // BUNDLE)
    weighed = scratch.keep(
        terms.join(found, "term").select("item", "term", weight.alias("weight"), F.pmod(F.xxhash64("item"), F.lit(max(1, bundles))).alias("bundle"))
        .withColumn("owner", owner_of(F.col("weight")))
    )

    state = spark.createDataFrame([], STATE)
    floors = spark.createDataFrame([], "item long, floor long")
    owners = len(OWNER_WEIGHTS) + 1
    for owner in range(owners):
        rest = F.sum(F.when(F.col("owner") > owner, F.col("weight")).otherwise(0)) * FULL_PART
        limits = weighed.groupBy("item").agg(rest.alias("rest")).join(floors, "item", "left").select("item", "rest", F.coalesce("floor", F.lit(0)).alias("floor"))
        askers = (
            weighed.where(F.col("owner") == owner).join(limits, "item").groupBy("bundle", "term", "weight")
            .agg(F.collect_list(F.struct("item", "rest", "floor")).alias("items"))
        )
        owned = lists.join(askers, "term").select("bundle", "block", "weight", "items", "docs", "times", "lengths")
        carried = state.join(limits, "item").select("bundle", "block", "item", "docs", "scores", "rest", "floor")
        state = scratch.keep(
            carried.groupBy("bundle", "block").cogroup(owned.groupBy("bundle", "block"))
            .applyInArrow(add_terms(counted or 0, length or 0, top, owner == owners - 1), STATE)
        )
        reached = state.groupBy("item").agg(F.max("reached").alias("reached"))
        floors = scratch.keep(limits.join(reached, "item", "left").select("item", F.greatest("floor", F.coalesce("reached", F.lit(0))).alias("floor")))

    won = (
        state.join(floors, "item").select("item", "block", "floor", F.explode(F.arrays_zip("docs", "scores")).alias("won"))
        .select("item", "block", F.col("won.docs").alias("place"), F.col("won.scores").alias("score"), "floor").where("score >= floor")
    )
    named = won.join(directory.select("block", F.posexplode("keys").alias("place", "key")), ["block", "place"])
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("key"), "block", "place")
    ranked = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(asked.select("item", "item_key"), "item").select(
        F.col("item_key").alias(item_key), "rank", F.col("key").alias(key), "score"
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, to find leaked test passages."""
    folder = data_dir.rstrip("/")
    return best_documents(spark, spark.read.parquet(f"{folder}/benchmark.parquet"), spark.read.parquet(f"{folder}/documents.parquet"))
