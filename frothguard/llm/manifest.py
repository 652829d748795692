"""Hash tree over a dataset's rows, with a proof for each row that leads to one root digest.

A row's place in its group is its key's rank. It comes from compressed bitmaps: 64-bit words of key bits,
of which only words with a bit are kept, merged over all tasks, with running counts over their ranges. So
rows are never sorted. Their digests then drop into the numbered slots of runs of eight, level by level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frothguard.llm.storage import Scratch

RUN = 8  # nodes below one parent
RANGE_BITS = 12  # a count in the directory covers so many bits of the words below it
CHUNK = 1 << 16  # equal rows that are written out together
PATH = "array<struct<left string, right string>>"


def record_digest(*values: Column) -> Column:
    """SHA-256 of the values as text, each after its length in bytes; a null is ``-``."""
    text = [v.cast("string") for v in values]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return F.sha2(F.concat(*marked).cast("binary"), 256)


def with_counts_before(words: DataFrame) -> DataFrame:
    """``words(part, word, n, ...)`` with ``before``: the sum of ``n`` over the part's smaller words.

    Ranges of words are totalled, then ranges of ranges, until one is left; no window covers more
    than ``2 ** RANGE_BITS`` rows.
    """
    levels, current = [], words.select("part", F.col("word").alias("at"), "n")
    while True:
        inner = Window.partitionBy("part", "above").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
        current = current.withColumn("above", F.shiftright("at", RANGE_BITS))
        levels.append(current.select("part", "at", "above", F.coalesce(F.sum("n").over(inner), F.lit(0)).alias("before")))
        current = current.groupBy("part", F.col("above").alias("at")).agg(F.sum("n").alias("n"))
        if current.groupBy("part").count().where("count > 1").isEmpty():
            break
    known = levels.pop()
    while levels:
        upper = known.select("part", F.col("at").alias("above"), F.col("before").alias("upper"))
        known = levels.pop().join(upper, ["part", "above"]).withColumn("before", F.col("before") + F.col("upper")).drop("upper")
    return words.join(known.select("part", F.col("at").alias("word"), "before"), ["part", "word"])


def with_ranks(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """``rows(part, id, copies, ...)`` with ``place``, the copies in the part with a smaller id, and ``shared``.

    ``shared`` marks ids that stand for more than one copy. Null ids come first.
    """
    # words count from 1 at the smallest id
    word = F.coalesce(F.shiftright("id", 6) + (1 << 57) + 1, F.lit(0))
    placed = rows.withColumn("word", word).withColumn("bit", F.coalesce(F.col("id").bitwiseAND(63), F.lit(0)).cast("int"))
    words = scratch.keep(
        placed.groupBy("part", "word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"), F.sum("copies").alias("n"))
    )
    # only words with more copies than bits need a count for each of their ids
    crowded = words.where("n > bit_count(bits)").select("part", "word")
    more = (
        placed.join(crowded, ["part", "word"]).groupBy("part", "word", "bit").agg((F.sum("copies") - 1).alias("more")).where("more > 0")
        .groupBy("part", "word").agg(F.collect_list(F.struct("bit", "more")).alias("extra"))
    )
    counted = scratch.keep(with_counts_before(words).join(more, ["part", "word"], "left"))
    lower = F.bit_count(F.expr("bits & ~shiftleft(-1L, bit)")).cast("long")
    extra = F.expr("coalesce(aggregate(filter(extra, e -> e.bit < bit), 0L, (total, e) -> total + e.more), 0L)")
    shared = F.expr("coalesce(exists(extra, e -> e.bit = bit), false)")
    found = placed.join(counted, ["part", "word"])
    return found.withColumn("place", F.col("before") + lower + extra).withColumn("shared", shared).select(*rows.columns, "place", "shared")


def with_places(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """``rows(part, id, leaf, row)`` with their places 0, 1, ... in the part, by id and then by leaf."""
    ranked = scratch.keep(with_ranks(rows.withColumn("copies", F.lit(1).cast("long")), scratch))
    alone = ranked.where("NOT shared").select("part", "leaf", "row", "place")
    twins = ranked.where("shared")
    if twins.isEmpty():
        return alone
    # rows with one key are ranked by their digests in the same way; equal rows take consecutive places
    twins = (
        twins.groupBy("part", "id", "leaf", "row", F.col("place").alias("first")).agg(F.sum("copies").alias("copies"))
        .select(F.struct("part", "id").alias("part"), F.conv(F.substring("leaf", 1, 15), 16, 10).cast("long").alias("id"), "leaf", "row", "first", "copies")
    )
    twins = with_ranks(scratch.keep(twins.withColumn("part", F.to_json("part")).withColumn("owner", F.col("part"))), scratch)
    chunks = twins.withColumn("from", F.explode(F.expr(f"sequence(0L, copies - 1, {CHUNK}L)"))).repartition("part", "id", "from")
    each = chunks.withColumn("step", F.explode(F.expr(f"sequence(from, least(from + {CHUNK}L, copies) - 1)")))
    part = F.coalesce(F.get_json_object("owner", "$.part"), F.lit(""))
    return alone.unionByName(each.select(part.alias("part"), "leaf", "row", (F.col("first") + F.col("place") + F.col("step")).alias("place")))


def joined(slots: Column) -> Column:
    return F.array_join(F.transform(slots, lambda s: s.digest), "")


def tree(nodes: DataFrame, scratch: Scratch) -> tuple[list[DataFrame], DataFrame]:
    """The runs of each level of every part's tree, and (part, digest, height) of the parts' last nodes.

    ``nodes`` has part, place, digest, row and n, the number of nodes in the part.
    """
    levels, tops = [], [nodes.where("n = 1").select("part", "digest", F.lit(0).alias("height"))]
    most = nodes.agg(F.max("n")).first()[0] or 0
    while most > 1:
        slot = F.struct((F.col("place") % RUN).alias("slot"), F.struct("digest", "row").alias("node"))
        runs = nodes.where("n > 1").groupBy("part", F.floor(F.col("place") / RUN).alias("run"), "n").agg(F.map_from_entries(F.collect_list(slot)).alias("by_slot"))
        slots = F.transform(F.sequence(F.lit(0).cast("long"), F.size("by_slot").cast("long") - 1), lambda i: F.col("by_slot")[i])
        levels.append(scratch.keep(runs.select("part", "run", F.ceil(F.col("n") / RUN).alias("n"), slots.alias("slots"))))
        nodes = levels[-1].select("part", F.col("run").alias("place"), F.sha2(joined(F.col("slots")).cast("binary"), 256).alias("digest"), F.lit(None).alias("row"), "n")
        tops.append(nodes.where("n = 1").select("part", "digest", F.lit(len(levels)).alias("height")))
        most = -(-most // RUN)
    return levels, reduce(DataFrame.unionByName, tops)


def leaf_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """(part, digest, row, path) of all leaves of parts with more than one; ``tops`` has part, height and path.

    A path lists, from the leaf upwards, the digests to the left and to the right of the own one.
    """
    at_height = lambda height: tops.where(F.col("height") == height).select("part", F.lit(0).cast("long").alias("run"), "path")
    above, children = at_height(len(levels)), None
    for height in range(len(levels) - 1, -1, -1):
        runs = levels[height].join(above, ["part", "run"])
        beside = F.struct(
            joined(F.expr("slice(slots, 1, slot)")).alias("left"), joined(F.expr("slice(slots, slot + 2, size(slots))")).alias("right")
        )
        children = runs.select("part", "run", "path", "slots", F.posexplode("slots").alias("slot", "node")).select(
            "part", (F.col("run") * RUN + F.col("slot")).alias("run"), F.concat(F.array(beside), "path").cast(PATH).alias("path"), "node.*"
        )
        above = children.select("part", "run", "path").unionByName(at_height(height))
    return children.select("part", "digest", "row", "path")


def dataset_manifest(spark: SparkSession, rows: DataFrame, key: str = "doc_id", group: str = "lang", leaf: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot`` (of the row's group), ``root`` (of all) and ``path``, which proves the row.

    ``leaf`` holds each row's digest and ``key`` a whole number. Rows of a group stand by ascending key,
    null keys first, equal keys by digest; groups by their bytes, the null group first. Repeated rows are
    leaves of their own. An empty table gives no rows. Columns named like the added ones are replaced.
    Only small columns should be passed: all of them travel with the digests.
    """
    scratch = Scratch(spark, "manifest")
    kept = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    part = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = scratch.keep(rows.select(part.alias("part"), F.col(key).cast("long").alias("id"), F.col(leaf).alias("leaf"), F.struct(*kept).alias("row")))
    sizes = leaves.groupBy("part").agg(F.count("*").alias("n"))
    nodes = scratch.keep(with_places(leaves, scratch).join(sizes, "part").withColumnRenamed("leaf", "digest"))
    levels, subroots = tree(nodes, scratch)
    subroots = scratch.keep(subroots)

    # there is one row for each group from here on
    order = F.row_number().over(Window.orderBy("part")) - 1
    groups = F.count("*").over(Window.partitionBy())
    heads = scratch.keep(subroots.select(F.lit("").alias("part"), order.cast("long").alias("place"), "digest", F.struct("part", "height").alias("row"), groups.alias("n")))
    upper, root = tree(heads, scratch)
    alone = F.array().cast(PATH)
    if upper:
        over = leaf_paths(upper, root.withColumn("path", alone))
    else:
        over = heads.select("part", "digest", "row", alone.alias("path"))
    tops = scratch.keep(over.crossJoin(root.select(F.col("digest").alias("root"))).select("row.*", F.col("digest").alias("subroot"), "root", "path"))

    proven = nodes.where("n = 1").join(tops.select("part", "path"), "part").select("part", "digest", "row", "path")
    if levels:
        proven = proven.unionByName(leaf_paths(levels, tops))
    return proven.join(F.broadcast(tops.select("part", "subroot", "root")), "part").select("row.*", "subroot", "root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to along a path."""
    return F.aggregate(path, leaf, lambda digest, beside: F.sha2(F.concat(beside.left, digest, beside.right).cast("binary"), 256))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A proof for every document, tried on texts of which a third were changed to lower case."""
    documents = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaf = record_digest(*fields, F.col("text"))
    current = F.when(changed, record_digest(*fields, F.translate("text", capitals, capitals.lower()))).otherwise(leaf)
    proofs = dataset_manifest(spark, documents.select("doc_id", "lang", leaf.alias("leaf"), current.alias("current")))
    siblings = F.array_join(F.transform("path", lambda p: F.concat(p.left, p.right)), "")
    found = proofs.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"),
        folded(F.col("current"), F.col("path")).alias("folded_root"),
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
