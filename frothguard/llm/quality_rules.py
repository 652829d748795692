"""Quality rules whose cutoffs provably reject few good documents in each stratum.

Each rule measures one kind of junk. Sets of cutoffs for all rules together are tried on labelled good
documents from lenient to strict, and the last one is chosen before an exact binomial test first fails
to bound the rate of false rejections. As the order is fixed beforehand, each test may use a stratum's
whole level. A stratum where no set can be proven safe uses none.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frothguard.llm.storage import Scratch

GAPS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
# Rules (larger is worse) and the cutoffs that are tried for each of them.
RULES = ("symbol_share", "shout_share", "upper_share", "duplicate_line_share", "repeat_share", "same_word_share")
CUTOFFS = (0.02, 0.05, 0.08, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.8)
# The sets in the order of their tests: cutoffs of the first three rules, on characters, and of the
# others, on repeats. Good texts repeat themselves more than they use symbols.
LENIENT, USUAL, FIRM = CUTOFFS[:3:-1], CUTOFFS[3], CUTOFFS[4]
SETS = (
    *((c, CUTOFFS[-1]) for c in (*LENIENT, USUAL)),
    *((USUAL, c) for c in LENIENT[1:]),
    *((c, FIRM) for c in CUTOFFS[2:0:-1]),
    *((CUTOFFS[1], c) for c in CUTOFFS[3:0:-1]),
    (CUTOFFS[0], CUTOFFS[1]), (CUTOFFS[0], CUTOFFS[0]),
)
FALSE_REJECTIONS = 0.06
ERROR_LEVEL = 0.05


def numbered(rows: DataFrame) -> list[Column]:
    """The columns of ``rows`` under their numbers, so that none of the caller's names can clash with a step's."""
    return [F.col(f"`{c}`").alias(str(i)) for i, c in enumerate(rows.columns)]


def named_again(rows: DataFrame, *replaced: str) -> list[Column]:
    """The numbered columns under the names that they have in ``rows``, without those that are ``replaced``."""
    return [F.col(f"`{i}`").alias(c) for i, c in enumerate(rows.columns) if c not in replaced]


def with_text_measures(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with a struct column ``measures`` of counts and rule values of each whole text.

    A column already named ``measures`` is replaced.
    """
    body = F.coalesce(F.col(f"`{documents.columns.index(text)}`"), F.lit(""))
    step = documents.select(numbered(documents)).withColumn("_words", F.filter(F.split(body, GAPS), lambda w: w != ""))
    step = step.withColumn("_ids", F.transform("_words", lambda w: F.xxhash64(w)))
    step = step.withColumn(
        "_windows",
        F.slice(
            F.transform("_ids", lambda x, i: F.xxhash64(x, *[F.get("_ids", i + k) for k in range(1, WINDOW)])),
            1, F.greatest(F.size("_ids") - WINDOW + 1, F.lit(0)),
        ),
    )
    step = step.withColumn(
        "_repeats",
        F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(F.transform("_windows", lambda x, i: F.struct(x.alias("id"), i.alias("at"))))),
    )
    same = lambda x, i, k: x.id == F.get("_repeats", i + k).id
    step = step.withColumn("_starts", F.sort_array(F.transform(F.filter("_repeats", lambda x, i: same(x, i, -1) | same(x, i, 1)), lambda x: x.at)))
    # each repeated window adds the words up to the next one's start
    reach = F.transform("_starts", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", i + 1) - at, F.lit(WINDOW))))
    lines = F.filter(F.split(body, "\n"), lambda line: F.length(F.translate(line, " \t\x0b\x0c\r", "")) > 0)
    marked = lambda signs: F.length(body) - F.length(F.translate(body, signs, ""))
    step = step.withColumn("_lines", lines).withColumn(
        "_counts",
        F.struct(
            F.size("_words").cast("long").alias("n_words"),
            F.length(F.translate(body, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
            marked(SYMBOLS).cast("long").alias("n_symbols"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
            F.coalesce(F.aggregate(reach, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long").alias("n_repeat_words"),
            F.size("_lines").alias("n_lines"),
            marked("!").alias("n_shouts"),
            (F.length(body) - F.length(F.regexp_replace(body, r"\p{Lu}+", ""))).alias("n_upper"),
            (F.size("_words") - F.size(F.array_distinct("_words"))).alias("n_same_words"),
        ),
    )
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(f"_counts.{part}").cast("double"), F.col(f"_counts.{whole}")), F.lit(0.0))
    measures = F.struct(
        "_counts.*",
        share("n_symbols", "word_chars").alias("symbol_share"),
        share("n_shouts", "word_chars").alias("shout_share"),
        share("n_upper", "word_chars").alias("upper_share"),
        share("n_dup_lines", "n_lines").alias("duplicate_line_share"),
        share("n_repeat_words", "n_words").alias("repeat_share"),
        # long texts repeat common words, so only words beyond the square root of the length count
        F.coalesce(
            F.greatest(F.lit(0.0), 1 - F.try_divide((F.col("_counts.n_words") - F.col("_counts.n_same_words")), F.sqrt("_counts.n_words"))), F.lit(0.0)
        ).alias("same_word_share"),
    )
    return step.select(*named_again(documents, "measures"), measures.alias("measures"))


def log_gamma(x: Column) -> Column:
    """Stirling's series after a shift by eight, right to about twelve digits for x >= 1."""
    y = x + 8
    series = (y - 0.5) * F.ln(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return series - sum((F.ln(x + k) for k in range(1, 8)), F.ln(x))


def binomial_tail(hits: Column, trials: Column, rate: float) -> Column:
    """P(X <= hits) for ``trials`` draws at ``rate``; 1 where hits reach the expected number.

    Below the mean, terms shrink from ``hits`` downwards, so terms beyond forty standard deviations
    add nothing.
    """
    hits, trials = hits.cast("double"), trials.cast("double")
    top = log_gamma(trials + 1) - log_gamma(hits + 1) - log_gamma(trials - hits + 1) + hits * F.ln(F.lit(rate)) + (trials - hits) * F.ln(F.lit(1 - rate))
    depth = F.least(hits, 40 * F.sqrt(trials) + 40).cast("int")
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))

    def add(state: Column, k: Column) -> Column:
        i = hits - k + 1
        term = state.term * i / (trials - i + 1) * ((1 - rate) / rate)
        return F.struct(term.alias("term"), (state.total + term).alias("total"))

    steps = F.when(depth > 0, F.sequence(F.lit(1), depth)).otherwise(F.array().cast("array<int>"))
    tail = F.exp(top) * F.aggregate(steps, start, add, lambda s: s.total)
    return F.when(hits < trials * rate, tail).otherwise(F.lit(1.0))


def safe_cutoffs(good: DataFrame, rate: float = FALSE_REJECTIONS, level: float = ERROR_LEVEL) -> DataFrame:
    """(stratum, cutoffs): the strictest proven set; strata without one are left out.

    ``good`` holds the stratum and measures of labelled good documents. With probability
    ``1 - level``, no stratum loses more than ``rate`` of its good documents to the rules.
    """
    sets = [dict(zip(RULES, (characters,) * 3 + (repeats,) * 3, strict=True)) for characters, repeats in SETS]
    lost = [F.count_if(reduce(or_, [F.col(f"measures.{r}") > c for r, c in cutoffs.items()])) for cutoffs in sets]
    counts = good.groupBy("stratum").agg(F.count("*").alias("n"), F.array(*lost).alias("lost"))
    share = level / max(1, counts.count())
    tried = counts.select("stratum", "n", F.posexplode("lost").alias("step", "lost"))
    failed = ~(binomial_tail(F.col("lost"), F.col("n"), rate) <= share)
    passed = tried.groupBy("stratum").agg(F.coalesce(F.min(F.when(failed, F.col("step"))), F.lit(len(sets))).alias("passed"))
    table = F.array(*[F.struct(*[F.lit(c).alias(r) for r, c in cutoffs.items()]) for cutoffs in sets])
    return passed.where("passed > 0").select("stratum", F.get(table, F.col("passed") - 1).alias("cutoffs"))


def base_failed() -> Column:
    """Under ten words, or more than a fifth of the words in five-word windows that repeat."""
    return (F.col("measures.n_words") < 10) | (100 * F.col("measures.n_repeat_words") > 20 * F.col("measures.n_words"))


def stratum_of(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def learn_cutoffs(measured: DataFrame, labels: DataFrame, key: str = "doc_id", stratum: str = "lang") -> DataFrame:
    """Safe cutoffs from the labelled good rows of ``measured`` that pass the base rule.

    ``labels`` has the key and ``quality``, 1 for good. A key with several labels is good only if
    all of them say so; null keys and null labels count for nothing.
    """
    good = labels.groupBy(key).agg(F.min("quality").alias("quality")).where("quality = 1").select(key)
    rows = measured.where(~base_failed()).select(key, stratum_of(stratum).alias("stratum"), "measures")
    return safe_cutoffs(rows.join(good, key, "left_semi"))


def judge_quality(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """``measured`` with base_failed and kept: the base rule passed and no cutoff of the stratum exceeded.

    A null stratum is one of its own. Strata without cutoffs use the base rule alone. Repeated rows
    are judged alike and all of them stay.
    """
    table = cutoffs.select(F.col("stratum").alias("_stratum"), F.col("cutoffs").alias("_cutoffs"))
    own = measured.select(*numbered(measured), "measures", stratum_of(stratum).alias("_own"))
    rows = own.join(table, F.col("_own") == F.col("_stratum"), "left")
    exceeded = reduce(or_, [F.coalesce(F.col(f"measures.{r}") > F.col(f"_cutoffs.{r}"), F.lit(False)) for r in RULES])
    return rows.select(
        *named_again(measured, "base_failed", "kept"), base_failed().alias("base_failed"), (~base_failed() & ~exceeded).alias("kept"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document, with cutoffs proven on the labelled ones."""
    scratch = Scratch(spark, "quality")
    measured = scratch.keep(with_text_measures(read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")).drop("text"))
    cutoffs = scratch.keep(learn_cutoffs(measured, read_table(spark, data_dir, "labels")))
    counts = [f"measures.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judge_quality(measured, cutoffs).select("doc_id", *counts, "base_failed", "kept")


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that fail the base rule or a proven cutoff."""
    scratch = Scratch(spark, "quality")
    # written before the verdict filters it: a filter pushed into the measures would repeat them many times
    measured = scratch.keep(with_text_measures(docs))
    cutoffs = scratch.keep(learn_cutoffs(measured, read_table(spark, data_dir, "labels")))
    return judge_quality(measured, cutoffs).where("kept").select(docs.columns)
