"""Near-duplicate vectors by cross-polytope hashing, with every reported link checked exactly.

A vector is turned by random signs and fast Hadamard transforms; the nearest axis, with its sign, is
its hash. Several such hashes together name a bucket, and each vector also enters the buckets whose
axes were nearly as close. The numbers of hashes and tables follow from the row count and from the
chance that a pair right at the threshold meets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frothguard.llm.components import connected_components
from frothguard.llm.jaccard_join import SharedLongLists, group_starts, list_groups
from frothguard.llm.shingles import PLACES, mix
from frothguard.llm.storage import Scratch

PROBES = 4  # buckets a vector enters in each table
MISSED = 0.001  # chance that a pair at the threshold meets in no table
BUCKET_ROWS = 32  # unrelated vectors expected in a bucket at most
BLOCK = 1024  # vectors of a bucket that are compared with as many others in one task


def hadamard(x: np.ndarray) -> np.ndarray:
    """The normalised fast Hadamard transform of each row; the width is a power of two."""
    half = 1
    while half < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), -1)
        half *= 2
    return x / math.sqrt(x.shape[1])


def bucket_keys(vectors: np.ndarray, hashes: int, tables: int) -> np.ndarray:
    """The buckets of each unit vector: ``PROBES`` in each table."""
    count, width = vectors.shape
    padded = np.zeros((count, max(2, 1 << (width - 1).bit_length())))
    padded[:, :width] = vectors
    keys, rows = [], np.arange(count)[:, None]
    near = min(PROBES, padded.shape[1])
    for table in range(tables):
        codes, losses = [], []
        for k in range(hashes):
            turned = padded
            for signs in np.random.default_rng([table, k]).choice([-1.0, 1.0], size=(3, padded.shape[1])):
                turned = hadamard(turned * signs)
            reach = np.abs(turned)
            axes = np.argsort(-reach, axis=1, kind="stable")[:, :near]
            codes.append(axes * 2 + (turned[rows, axes] < 0))
            losses.append(reach[rows, axes[:, :1]] - reach[rows, axes[:, 1:]])
        first = np.stack([c[:, 0] for c in codes], axis=1)
        order = np.argsort(np.concatenate(losses, axis=1), axis=1, kind="stable")
        for probe in range(PROBES):
            chosen = first.copy()
            if probe and probe <= order.shape[1]:
                k, place = np.divmod(order[:, probe - 1], near - 1)
                chosen[np.arange(count), k] = np.stack(codes)[k, np.arange(count), place + 1]
            key = np.full(count, width * 1009 + table, dtype=np.uint64)
            for k in range(hashes):
                key = mix(key * PLACES[0] + chosen[:, k].astype(np.uint64))
            keys.append(key.view(np.int64))
    return np.stack(keys, axis=1)


def tables_needed(width: int, hashes: int, cosine: float) -> int:
    """Tables after which a pair at the threshold is missed with a chance of ``MISSED`` at most."""
    rng = np.random.default_rng(7)
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in rng.normal(size=(2, 2000, max(2, width))))
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = cosine * a + math.sqrt(1 - cosine**2) * b / np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-12)
    met = (bucket_keys(a, hashes, 1)[:, :, None] == bucket_keys(b, hashes, 1)[:, None, :]).any(axis=(1, 2)).mean()
    return max(1, math.ceil(math.log(MISSED) / math.log(max(1e-9, 1 - min(met, 0.999)))))


def unit_rows(column: pa.Array) -> np.ndarray:
    """Equally long vectors as rows of length one, in double precision."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    found = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)
    found /= np.abs(found).max(axis=1, keepdims=True)  # keeps squares of extreme components in range
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def hash_vectors(plan: dict[int, tuple[int, int]]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = np.array(batch.column("width").to_pylist(), dtype=int)
            for width in np.unique(widths):
                part = batch.filter(pa.array(widths == width))
                keys = bucket_keys(unit_rows(part.column("vector")), *plan[int(width)])
                yield pa.RecordBatch.from_pydict({"code": part.column("code"), "keys": pa.array([np.unique(k) for k in keys], pa.list_(pa.int64()))})

    return run


def compare_buckets(cosine: float) -> Callable:
    """A task that counts each vector's links and joins linked vectors, without listing pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in list_groups(batches):
            starts = group_starts(table)
            codes, copies, block, whole = (table.column(c).to_numpy() for c in ("code", "copies", "block", "whole"))
            vectors = table.column("vector").combine_chunks()
            out = []
            for a, b in zip(starts, np.append(starts[1:], table.num_rows), strict=True):
                if b - a < 2:
                    continue
                unit = unit_rows(vectors.slice(a, b - a))
                linked = unit @ unit.T >= cosine
                linked &= whole[a] | (block[a:b, None] != block[None, a:b])
                np.fill_diagonal(linked, False)
                if not linked.any():
                    continue
                root = np.arange(b - a)
                while True:
                    lower = np.minimum(root, np.where(linked, root, b - a).min(axis=1))
                    if (lower == root).all():
                        break
                    root = lower
                i, j = np.nonzero(linked)
                new = ~SharedLongLists(table.slice(a, b - a)).earlier(i, j)
                counts = np.bincount(i[new], weights=copies[a:b][j[new]], minlength=b - a).astype(np.int64)
                out.append((codes[a:b], codes[a:b][root], counts))
            parts = [np.concatenate(p) for p in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 3
            yield pa.RecordBatch.from_pydict(dict(zip(("a", "b", "links"), parts, strict=True)))

    return run


def similar_vectors(spark: SparkSession, vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """(key, n_links, component_id, kept) per row, from links at ``cosine`` or above.

    n_links counts the other rows linked directly, component_id is the smallest key that links lead
    to, and kept marks the row that has it. Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing; so do vectors of different lengths. Equal vectors link
    and count one by one, though they are compared once. Other columns are not read.
    """
    scratch = Scratch(spark, "similar-vectors")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = scratch.keep(
        vectors.select(F.col(key), F.when(F.coalesce(usable, F.lit(False)), F.col(vector).cast("array<double>")).alias("vector")).select(
            key, F.when(F.col("vector").isNotNull(), F.xxhash64("vector")).alias("code"), "vector"
        )
    )
    distinct = scratch.keep(
        rows.where("code IS NOT NULL").groupBy("code").agg(F.count("*").alias("copies"), F.first("vector").alias("vector")).withColumn("width", F.size("vector"))
    )
    plan = {}
    for width, count in distinct.groupBy("width").count().collect():
        hashes = max(1, math.ceil(math.log(max(1, count / BUCKET_ROWS)) / math.log(max(4, 2 * width))))
        plan[width] = (hashes, tables_needed(width, hashes, cosine))

    hashed = scratch.keep(distinct.mapInArrow(hash_vectors(plan), "code long, keys array<long>"))
    blocks = F.ceil(F.col("length") / BLOCK).cast("int")
    shared = (
        hashed.select("code", F.explode("keys").alias("key"))
        .withColumn("length", F.count("*").over(Window.partitionBy("key")))
        .where("length > 1")
        .withColumn("block", F.pmod(F.xxhash64("code"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("key", "code", "block", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))
        .withColumn("whole", F.col("left") == F.col("right"))
        .join(distinct.drop("width"), "code")
        .join(hashed.withColumnRenamed("keys", "long_lists"), "code")
    )
    dealt = shared.repartition("key", "left", "right").sortWithinPartitions("key", "left", "right", "code")
    found = scratch.keep(dealt.mapInArrow(compare_buckets(cosine), "a long, b long, links long"))
    links = found.groupBy(F.col("a").alias("code")).agg(F.sum("links").alias("links"))
    roots = connected_components(spark, found.select("a", "b"), scratch).withColumnRenamed("node", "code")

    placed = rows.select(key, "code").join(
        distinct.select("code", "copies").join(links, "code", "left").join(roots, "code", "left"), "code", "left"
    ).withColumn("root", F.coalesce("root", "code"))
    smallest = placed.where("root IS NOT NULL").groupBy("root").agg(F.min(key).alias("smallest"))
    count = F.coalesce(F.col("links"), F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
    placed = placed.join(smallest, "root", "left").select(key, count.alias("n_links"), F.coalesce("smallest", key).alias("component_id"))
    return placed.withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(False)))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.95."""
    return similar_vectors(spark, spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"))
