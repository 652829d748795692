"""Removal of lines that many documents repeat, by levelled sorted runs of line hashes.

Documents come in batches, those with the largest keys first. A batch drops the hashes that the runs
already hold as frequent, and adds the rest with their counts as a run of its own. When a level has
several runs, they are merged into one of the next level. Runs are stored in sorted buckets of the same
hashes, so a new batch is merged with them where they lie.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frothguard.llm.storage import Scratch

BATCHES = 8
RUNS_PER_LEVEL = 4
BUCKET_ROWS = 4_000_000
HASH = ["high", "low"]  # two 64-bit hashes of a line
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class HashRuns:
    """Sorted runs of (high, low, found, keeper), a line's hash, its documents and the largest key among them."""

    def __init__(self, scratch: Scratch, least: int, buckets: int) -> None:
        self.spark, self.folder, self.least, self.buckets = scratch.spark, scratch.folder, least, buckets
        self.name, self.written = f"line_runs_{uuid.uuid4().hex[:12]}", 0
        self.levels: list[list[int]] = [[]]  # the numbers of the runs of each level

    def path(self, run: int) -> str:
        return f"{self.folder}/run-{run}"

    def store(self, run: DataFrame) -> int:
        self.written, self.schema = self.written + 1, run.schema
        dealt = run.repartition(self.buckets, *HASH).write.format("parquet").bucketBy(self.buckets, *HASH).sortBy(*HASH)
        dealt.option("path", self.path(self.written)).saveAsTable(f"{self.name}_{self.written}")
        return self.written

    def merged(self, runs: list[int]) -> DataFrame:
        # read as files: Spark takes a union of bucketed tables for dealt out by hash, which it is not
        rows = self.spark.read.schema(self.schema).parquet(*map(self.path, runs))
        return rows.groupBy(*HASH).agg(F.sum("found").alias("found"), F.max("keeper").alias("keeper"))

    def add(self, batch: DataFrame) -> None:
        """Add the hashes of ``batch(high, low, key)``; its keys must be below those of earlier batches."""
        fresh = batch.groupBy(*HASH).agg(F.count("*").alias("found"), F.max("key").alias("keeper"))
        for run in (run for level in self.levels for run in level):
            known = self.spark.table(f"{self.name}_{run}").where(F.col("found") >= self.least).select(*HASH)
            fresh = fresh.join(known.hint("merge"), HASH, "left_anti")
        self.levels[0].append(self.store(fresh))
        for k, level in enumerate(self.levels):
            if len(level) == RUNS_PER_LEVEL:
                if k + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[k + 1].append(self.store(self.merged(level)))
                level.clear()

    def frequent(self) -> DataFrame:
        """The hashes found in enough documents."""
        return self.merged([run for level in self.levels for run in level]).where(F.col("found") >= self.least)

    def forget(self) -> None:
        """Take this object's tables out of the session's catalog."""
        for k in range(1, self.written + 1):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name}_{k}")


def long_lines(text: Column, shortest: int) -> Column:
    """Place and hash of every line whose key is long enough; keys ignore outer white space and the case of A-Z."""
    lines = F.transform(F.split(text, "\n"), lambda line, at: F.struct(at.alias("at"), line.alias("key")))
    lines = F.filter(lines, lambda x: F.octet_length(x.key) >= shortest)
    lines = F.transform(lines, lambda x: F.struct(x.at.alias("at"), F.btrim(x.key, F.lit(" \t\n\x0b\x0c\r")).alias("key")))
    lines = F.filter(lines, lambda x: F.char_length(x.key) >= shortest)
    lines = F.transform(lines, lambda x: F.struct(x.at.alias("at"), F.translate(x.key, CAPITALS, CAPITALS.lower()).alias("key")))
    return F.transform(lines, lambda x: F.struct(x.at.alias("at"), F.xxhash64(x.key).alias("high"), F.xxhash64(F.lit(1), x.key).alias("low")))


def without_repeated_lines(
    spark: SparkSession, documents: DataFrame, key: str = "doc_id", text: str = "text", least: int = 5, shortest: int = 40
) -> DataFrame:
    """``documents`` without the lines that ``least`` of them share, and with ``n_lines`` and ``n_dropped``.

    Such a line stays only in the document with the largest ``key``, a number. Lines shorter than
    ``shortest`` characters always stay. A null or empty text is one empty line. Null keys count as smaller
    than any; a line found only under null keys stays in all of them. Repeated rows count as documents of
    their own and are changed alike. Columns named like the added ones are replaced.
    """
    scratch = Scratch(spark, "line-dedup")
    kept = [c for c in documents.columns if c not in ("n_lines", "n_dropped")]
    rows = documents.select(F.struct(*kept).alias("row"), F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    hashed = scratch.keep(rows.select("key", "text_hash", long_lines(F.col("text"), shortest).alias("lines")).where("size(lines) > 0"))

    steps = [k / BATCHES for k in range(1, BATCHES)]
    total, borders = hashed.agg(F.sum(F.size("lines")), F.percentile_approx("key", steps)).first()
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    runs = HashRuns(scratch, least, max(partitions, -(-(total or 0) // BUCKET_ROWS)))
    once = hashed.select("key", F.explode(F.array_distinct(F.transform("lines", lambda x: F.struct(x.high.alias("high"), x.low.alias("low"))))).alias("line"))
    once = once.select("key", "line.*")
    borders = sorted(set(borders or []), reverse=True)
    for upper, lower in zip([None, *borders], [*borders, None], strict=True):
        below = F.lit(True) if upper is None else F.coalesce(F.col("key") <= upper, F.lit(True))
        above = F.lit(True) if lower is None else F.col("key") > lower
        runs.add(once.where(below & above))
    frequent = scratch.keep(runs.frequent().select(*HASH, "keeper"))
    runs.forget()

    places = hashed.select("key", "text_hash", F.inline("lines")).join(frequent, HASH).where("NOT key <=> keeper")
    drops = places.groupBy(F.col("key").alias("of_key"), F.col("text_hash").alias("of_text")).agg(F.collect_set("at").alias("drops"))
    found = rows.join(drops, F.col("key").eqNullSafe(F.col("of_key")) & (F.col("text_hash") == F.col("of_text")), "left")

    lines = F.split("text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "drops")
    shorter = F.array_join(F.transform(left, lambda at: F.get(lines, at)), "\n")
    changed = F.when(F.col("drops").isNull(), F.col(f"row.{text}")).otherwise(shorter)
    return found.select(
        *[changed.alias(c) if c == text else F.col(f"row.{c}") for c in kept],
        F.size(lines).cast("long").alias("n_lines"), F.coalesce(F.size("drops"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts of every document and a digest of what stays of its text."""
    documents = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet").select("doc_id", "text")
    kept = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256")
    return without_repeated_lines(spark, documents).select("doc_id", "n_lines", "n_dropped", kept)
