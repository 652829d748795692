"""Exact near-duplicate join of texts on the Jaccard similarity of their word shingles.

Texts with equal shingle sets count as one set from the start. Sets at or above the threshold must
share some of their first shingles in any fixed global order, so candidates come from matching keys:

* a small set enumerates every pair of its leading shingles, which makes rare, selective keys;
* a large set has too many such pairs, so it enters the inverted list of each leading shingle.

The size that divides the two is the cheapest by counted key and list costs. Shingles whose lists
are long go last in the global order, so common lines and passages rarely lead a set.

Lists are scanned twice. The first scan keeps for each set only its likeliest partner on either
side, which connects groups of near copies by few verified links. The second reports every pair
that may still link two different components. A parity sketch bounds each pair's similarity from
above, so no link is lost; pairs are then verified on whole sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frothguard.llm.components import connected_components
from frothguard.llm.shingles import PLACES, mix, shingle_rows
from frothguard.llm.storage import Scratch, sliced

SKETCH_BITS = 1024
LONG_LIST = 64  # lists above this length put their shingle last in the order
ORDER_TABLE = 1 << 18  # so many of the longest lists are sent to the tasks; others keep their place
BLOCK = 2048  # sets of a list that meet in one task
BOUNDARIES = (0, 10, 20, 40)  # set sizes that may divide small from large
KEY_COST = 20  # moving one key costs as much as looking at so many pairs


def least_overlap(size: int, percent: int) -> int:
    return -(-percent * size // 100)


def signature_keys(shingles: np.ndarray, late: np.ndarray, boundary: int, percent: int) -> np.ndarray:
    """Keys such that two sets at the threshold share one; ``late`` holds sorted shingles ordered last."""
    size = len(shingles)
    need = least_overlap(size, percent)
    if len(late) and size:
        found = late[np.minimum(np.searchsorted(late, shingles), len(late) - 1)] == shingles
        shingles = np.concatenate([shingles[~found], shingles[found]])
    keys = []
    # a small set can still match a set just above the boundary
    if size > boundary or 100 * size >= percent * (boundary + 1):
        keys.append(shingles[: size - need + 1])
    if 1 < size <= boundary:
        lead = shingles[: size - need + 2]
        first, second = np.array(list(combinations(range(len(lead)), 2))).T
        keys.append(mix(lead[first] * PLACES[0] + lead[second] * PLACES[1]))
    return np.concatenate(keys) if keys else shingles[:0]


def describe(key: str, text: str, late: np.ndarray, boundary: int, percent: int, sketches: bool) -> Callable:
    """A task that turns texts into set ids, sizes, keys and, if asked for, parity sketches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, text):
            rows = shingle_rows(batch.column(text))
            sizes = np.array([len(r) for r in rows], dtype=np.int64)
            ids = np.array([mix(mix(r ^ PLACES[4]).sum(keepdims=True))[0] if len(r) else 0 for r in rows], dtype=np.uint64)
            columns = {
                key: batch.column(key),
                "n_shingles": pa.array(sizes),
                "set_id": pa.array(ids.view(np.int64), mask=sizes == 0),
                "keys": pa.array([signature_keys(r, late, boundary, percent).view(np.int64) for r in rows], pa.list_(pa.int64())),
            }
            if sketches:
                columns["sketch"] = pa.array([parity(r) for r in rows], pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    return run


def parity(shingles: np.ndarray) -> bytes:
    counts = np.bincount((shingles >> np.uint64(17)).astype(np.int64) % SKETCH_BITS, minlength=SKETCH_BITS)
    return np.packbits(counts & 1).tobytes()


def wide_parity(shingles: np.ndarray) -> bytes:
    """A parity sketch with about as many bits as the set has shingles, so that it tells long texts apart too."""
    bits = 1 << max(10, len(shingles).bit_length())
    return np.packbits(np.bincount((shingles >> np.uint64(17)).astype(np.int64) % bits, minlength=bits) & 1).tobytes()


def possible_pairs(percent: int) -> Callable:
    """A task that leaves out pairs whose sketches prove that too many shingles differ."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = batch.column("left_size").to_numpy() + batch.column("right_size").to_numpy()
            apart = np.zeros(len(both), dtype=np.int64)
            for k, pair in enumerate(zip(batch.column("left_wide"), batch.column("right_wide"), strict=True)):
                x, y = sorted((np.frombuffer(s.as_buffer(), dtype=np.uint8) for s in pair), key=len)
                while len(y) > len(x):  # the halves of a sketch add up to the sketch of half as many bits
                    y = y[: len(y) // 2] ^ y[len(y) // 2 :]
                apart[k] = np.bitwise_count(x ^ y).sum(dtype=np.int64)
            yield batch.select(["a", "b"]).filter(pa.array(100 * (both - apart) >= percent * (both + apart)))

    return run


def list_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole groups of rows sorted by (key, left, right), across batch borders."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        group = group_starts(table)
        if len(group) > 1:
            yield table.slice(0, int(group[-1]))
            rest = table.slice(int(group[-1]))
        else:
            rest = table
    if rest is not None and rest.num_rows:
        yield rest


def group_starts(table: pa.Table) -> np.ndarray:
    parts = [table.column(c).to_numpy() for c in ("key", "left", "right")]
    new = np.ones(table.num_rows, dtype=bool)
    new[1:] = np.any([p[1:] != p[:-1] for p in parts], axis=0) if table.num_rows > 1 else True
    return np.flatnonzero(new)


def scan_lists(percent: int, every: bool) -> Callable:
    """A task that pairs the sets of each list: all possible links between components, or the likeliest ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in list_groups(batches):
            starts = group_starts(table)
            last = np.repeat(np.append(starts[1:], table.num_rows), np.diff(np.append(starts, table.num_rows)))
            ids, size, root, block, whole = (table.column(c).to_numpy() for c in ("set_id", "n_shingles", "root", "block", "whole"))
            sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), dtype=np.uint64).reshape(table.num_rows, -1)
            shared = SharedLongLists(table) if every else None
            best = np.full((2, table.num_rows), 2.0)
            partner = np.full((2, table.num_rows), -1)
            at, step = np.arange(table.num_rows), 0
            found = []
            while len(at := at[at + step + 1 < last[at]]):
                step += 1
                i, j = at, at + step
                ok = (root[i] != root[j]) & (whole[i] | (block[i] != block[j]))
                ok &= 100 * np.minimum(size[i], size[j]) >= percent * np.maximum(size[i], size[j])
                i, j = i[ok], j[ok]
                apart = np.bitwise_count(sketch[i] ^ sketch[j]).sum(axis=1, dtype=np.int64)
                both = size[i] + size[j]
                ok = 100 * (both - apart) >= percent * (both + apart)
                i, j, far = i[ok], j[ok], apart[ok] / both[ok]
                if every:
                    ok = ~shared.earlier(i, j)
                    found.append(np.stack([ids[i[ok]], ids[j[ok]]]))
                    continue
                for side, one, other in ((0, i, j), (1, j, i)):
                    nearer = far < best[side, one]
                    best[side, one[nearer]] = far[nearer]
                    partner[side, one[nearer]] = other[nearer]
            if not every:
                held = [np.flatnonzero(p >= 0) for p in partner]
                ends = [np.concatenate([ids[h] for h in held]), np.concatenate([ids[p[h]] for p, h in zip(partner, held, strict=True)])]
                yield pa.RecordBatch.from_pydict({"a": ends[0], "b": ends[1], "far": np.concatenate([f[h] for f, h in zip(best, held, strict=True)])})
                continue
            pairs = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
            pairs = np.unique(np.sort(pairs, axis=0), axis=1)
            yield pa.RecordBatch.from_pydict({"a": pairs[0], "b": pairs[1]})

    return run


class SharedLongLists:
    """Tells whether two sets of a list already meet in an earlier long list, so each pair is reported once."""

    def __init__(self, table: pa.Table) -> None:
        key = table.column("key").to_numpy()
        held = table.column("long_lists").combine_chunks()
        counts = np.diff(held.offsets.to_numpy())
        row = np.repeat(np.arange(table.num_rows), counts)
        lists = held.values.to_numpy()[held.offsets[0].as_py() : held.offsets[-1].as_py()]
        before = lists < key[row]
        row, lists = row[before], lists[before]
        names, place = np.unique(lists, return_inverse=True)
        self.bits = np.zeros((table.num_rows, len(names) // 64 + 1), dtype=np.uint64)
        np.bitwise_or.at(self.bits, (row, place // 64), np.uint64(1) << (place % 64).astype(np.uint64))

    def earlier(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        return (self.bits[i] & self.bits[j]).any(axis=1)


def verify_pairs(percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for left, right in zip(batch.column("left_set"), batch.column("right_set"), strict=True):
                x, y = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (left, right))
                both = np.sort(np.concatenate([x, y]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                good.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return run


def set_forms(text: str, wanted: np.ndarray, form: Callable[[np.ndarray], bytes]) -> Callable:
    """A task that returns ``form`` of the shingles of texts whose set id falls on a set bit of ``wanted``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, text):
            ids, sizes, forms = [], [], []
            for r in shingle_rows(batch.column(text)):
                if len(r):
                    set_id = mix(mix(r ^ PLACES[4]).sum(keepdims=True)).view(np.int64)[0]
                    if wanted[(set_id >> 6) % len(wanted)] >> np.uint64(set_id & 63) & np.uint64(1):
                        ids.append(set_id)
                        sizes.append(len(r))
                        forms.append(form(r))
            yield pa.RecordBatch.from_pydict(
                {"set_id": pa.array(ids, pa.int64()), "size": pa.array(sizes, pa.int64()), "form": pa.array(forms, pa.binary())}
            )

    return run


def wanted_bits(ids: DataFrame, words: int = 1 << 17) -> np.ndarray:
    """A bit table of fixed size that marks the given set ids, as a filter without misses."""
    marks = ids.groupBy(F.pmod(F.shiftright("set_id", 6), F.lit(words)).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(set_id & 63 as int))")).alias("bits")
    )
    table = np.zeros(words, dtype=np.int64)
    for row in marks.toLocalIterator():
        table[row.word] = row.bits
    return table.view(np.uint64)


def small_set_boundary(keys: DataFrame, percent: int) -> int:
    """The set size up to which pairs of leading shingles cost less than scanning lists."""
    by_list = keys.groupBy("key").agg(*[F.count_if(F.col("n_shingles") <= b).alias(f"in_{b}") for b in BOUNDARIES])
    looks = by_list.agg(*[F.sum(F.expr(f"in_{b} * (in_{b} - 1) / 2")).alias(f"looks_{b}") for b in BOUNDARIES]).first()
    classes = keys.where(F.col("n_shingles") <= max(BOUNDARIES)).groupBy("n_shingles").count().collect()
    best, least = 0, 0.0
    for b in BOUNDARIES[1:]:
        cost = -float(looks[f"looks_{b}"] or 0)
        for size, posted in classes:
            if 1 < size <= b:
                lead = size - least_overlap(size, percent) + 1
                kept = 100 * size >= percent * (b + 1)
                cost += KEY_COST * posted / lead * ((lead + 1) * lead / 2 - (0 if kept else lead))
        if cost < least:
            best, least = b, cost
    return best


def nearest_partners(pairs: DataFrame) -> DataFrame:
    """Of ``pairs(a, b, far)``, each set's nearest partner with a smaller id and with a larger one."""
    ends = F.array(F.struct(F.col("a").alias("one"), F.col("b").alias("other")), F.struct(F.col("b").alias("one"), F.col("a").alias("other")))
    both = pairs.select("far", F.inline(ends))
    nearest = F.struct("far", "other")
    kept = both.groupBy("one").agg(
        F.min(F.when(F.col("other") < F.col("one"), nearest)).alias("below"), F.min(F.when(F.col("other") > F.col("one"), nearest)).alias("above")
    )
    chosen = kept.select("one", F.explode(F.array("below.other", "above.other")).alias("other")).where("other IS NOT NULL")
    return chosen.select(F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")).distinct()


def similar_text_components(
    spark: SparkSession, documents: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80
) -> DataFrame:
    """(key, n_shingles, component_id) per row: components of texts whose 5-word shingles overlap enough.

    Two rows link when ``100 * |A & B| >= percent * |A | B|``. ``component_id`` is the smallest key
    that links lead to, the row's own included; null keys count as larger than any. A text with
    fewer than five words is one shingle; null texts and texts without words have none, link with
    nothing and keep their own key. Repeated rows stay and share a component. Other columns are
    not read. Sets are told apart by 64-bit hashes.
    """
    scratch = Scratch(spark, "similar-texts")
    rows = documents.select(key, text)
    kind = rows.schema[key].dataType.simpleString()
    base = f"{key} {kind}, n_shingles long, set_id long, keys array<long>"
    none = np.zeros(0, dtype=np.uint64)
    described = scratch.keep(rows.mapInArrow(describe(key, text, none, 0, percent, True), base + ", sketch binary"))
    sets = scratch.keep(
        described.where("set_id IS NOT NULL").groupBy("set_id").agg(F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    )

    posted = described.select("n_shingles", F.explode("keys").alias("key"))
    longest = posted.groupBy("key").count().where(F.col("count") > LONG_LIST).orderBy(F.desc("count"), "key").limit(ORDER_TABLE)
    late = np.sort(np.array([r.key for r in longest.select("key").toLocalIterator()], dtype=np.int64).view(np.uint64))
    boundary = small_set_boundary(posted, percent)

    leading = rows.mapInArrow(describe(key, text, late, boundary, percent, False), base)
    leading = leading.where("set_id IS NOT NULL").groupBy("set_id").agg(F.first("keys").alias("keys"))
    lists = scratch.keep(
        leading.select("set_id", F.explode("keys").alias("key"))
        .withColumn("length", F.count("*").over(Window.partitionBy("key")))
        .where("length > 1")
    )

    def scan(members: DataFrame, every: bool) -> DataFrame:
        blocks = F.ceil(F.col("length") / BLOCK).cast("int")
        dealt = (
            lists.withColumn("block", F.pmod(F.xxhash64("set_id"), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .select(
                "key", "set_id", "block", (F.col("block") == F.col("other")).alias("whole"),
                F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"),
            )
            .join(members, "set_id")
        )
        parts = dealt.repartition("key", "left", "right").sortWithinPartitions("key", "left", "right", "n_shingles", "set_id")
        found = parts.mapInArrow(scan_lists(percent, every), "a long, b long" + ("" if every else ", far double"))
        return found.distinct() if every else nearest_partners(found)

    def forms_of(pairs: DataFrame, form: Callable[[np.ndarray], bytes]) -> DataFrame:
        ends = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        found = rows.select(text).mapInArrow(set_forms(text, wanted_bits(ends), form), "set_id long, size long, form binary")
        return scratch.keep(found.groupBy("set_id").agg(F.first("size").alias("size"), F.first("form").alias("form")))

    def verified(pairs: DataFrame, wide: DataFrame) -> DataFrame:
        # most pairs are ruled out by their sketches; whole sets are many times larger and read only for the rest
        left = wide.select(F.col("set_id").alias("a"), F.col("size").alias("left_size"), F.col("form").alias("left_wide"))
        right = wide.select(F.col("set_id").alias("b"), F.col("size").alias("right_size"), F.col("form").alias("right_wide"))
        sketched = pairs.join(left, "a").join(right, "b").select("a", "b", "left_size", "right_size", "left_wide", "right_wide")
        pairs = scratch.keep(sketched.mapInArrow(possible_pairs(percent), "a long, b long"))
        shingles = forms_of(pairs, np.ndarray.tobytes)
        left = shingles.select(F.col("set_id").alias("a"), F.col("form").alias("left_set"))
        right = shingles.select(F.col("set_id").alias("b"), F.col("form").alias("right_set"))
        return pairs.join(left, "a").join(right, "b").select("a", "b", "left_set", "right_set").mapInArrow(
            verify_pairs(percent), "a long, b long"
        )

    likely = scratch.keep(scan(sets.withColumn("root", F.col("set_id")), False))
    # every set that has a possible partner at all is an end of one of these pairs
    wide = forms_of(likely, wide_parity)
    links = scratch.keep(verified(likely, wide))
    roots = connected_components(spark, links, scratch).withColumnRenamed("node", "set_id")

    long_lists = lists.where(F.col("length") > LONG_LIST).groupBy("set_id").agg(F.collect_set("key").alias("long_lists"))
    members = (
        sets.join(roots, "set_id", "left")
        .join(long_lists, "set_id", "left")
        .select("set_id", "n_shingles", "sketch", F.coalesce("root", "set_id").alias("root"),
                F.coalesce("long_lists", F.array().cast("array<long>")).alias("long_lists"))
    )
    more = verified(scan(members, True), wide)
    roots = connected_components(spark, links.unionByName(more), scratch).withColumnRenamed("node", "set_id")

    placed = described.select(key, "n_shingles", "set_id").join(roots, "set_id", "left")
    placed = placed.withColumn("root", F.coalesce("root", "set_id"))
    smallest = placed.where("root IS NOT NULL").groupBy("root").agg(F.min(key).alias("component_id"))
    return placed.join(smallest, "root", "left").select(key, "n_shingles", F.coalesce("component_id", key).alias("component_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document, at 5-word shingles and a similarity of 0.8."""
    documents = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    return similar_text_components(spark, documents)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each component: the one with the smallest id, null ids last.

    Rows that share an id are told apart by their text; full copies of a row count as one document.
    """
    row = F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    marked = docs.withColumn("_row", row)
    parts = similar_text_components(spark, marked, key="_row")
    chosen = parts.where("_row = component_id").select("_row").distinct()
    return marked.join(chosen, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)
