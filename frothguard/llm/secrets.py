"""Secrets in texts: keys of known form, and values beside credential words that are costly to guess.

The cost of a value is the least number of guesses over all ways to cut it into words, dates,
repeats, keyboard walks and runs that only brute force finds. Words are ranked by how often the documents
use them, however rare they are. So ordinary words and placeholders beside a credential word are cheap and stay; random values
are not.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from frothguard.llm.storage import Scratch, sliced, unused

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# Further credential words, up to the value that follows them on the line.
CONTEXT = re.compile(
    r"""(?<!\w)(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|api[ _-]?key|credentials?|bearer|private[ _-]key)(?!\w)"""
    r"""["']?(?:\x20?[:=]\x20?|\x20is\x20|\x20)["']?(?=[!-~]{8})""",
    re.ASCII | re.IGNORECASE,
)
VALUE = re.compile(r"[!-~]+")
AFTER_VALUE = "\"'.,;:)"
KINDS = ("assign", "access", "hex", "guess")
LEAST_GUESSES = 10.0  # as a power of ten
MOST_WORDS = 100_000  # so many frequent words are always at hand; rarer ones are looked up for the values that need them
FINENESS = 16  # words whose counts differ by less than one part in about 23 share a rank
LONGEST_WORD = 24
LONGEST_UNIT = 8  # characters that a repeat repeats
# Guesses for a keyboard walk (its first key and length) and for how often a unit repeats.
WALK, REPEAT = 2.7, 1.0

# Frequent passwords and words in them, the most frequent first.
COMMON_WORDS = """password 123456 qwerty admin welcome letmein login master dragon monkey shadow sunshine princess football
baseball superman batman michael jordan charlie secret hello freedom whatever trustno1 starwars summer winter spring autumn
test user guest root default changeme example sample token key value none null true false your my the pass word my own here
enter reset forgot required access private public data server database system service account email name
credentials credential passphrase passcode bearer https:// http:// www. .com .org .net .html""".split()
RANKS = {word: rank for rank, word in reversed(list(enumerate(COMMON_WORDS, 1)))}
KEY_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz")
LOOKALIKES = str.maketrans("4@831!0$57", "aabeiiosst")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/._]?(?:0?[1-9]|1[0-2])(?:[-/._]?(?:0?[1-9]|[12]\d|3[01]))?)?|(?:0?[1-9]|[12]\d|3[01])[-/._]?(?:0?[1-9]|1[0-2])[-/._]?(?:19|20)?\d\d")
STEPS = {(row[i], row[i + d]) for row in KEY_ROWS for d in (1, -1) for i in range(len(row)) if 0 <= i + d < len(row)}


def pieces(value: str, ranks: dict[str, int]) -> Iterator[tuple[int, int, float]]:
    """Words and dates in a value: start, end and the logarithm (base 10) of their guesses."""
    low = value.lower()
    plain = low.translate(LOOKALIKES)
    for i in range(len(value)):
        for j in range(i + 3, min(len(value), i + LONGEST_WORD) + 1):
            for form, extra in ((low, 0.0), (plain, 0.5)):
                if rank := ranks.get(form[i:j]):
                    yield i, j, math.log10(rank) + extra + (0.3 if value[i:j] != low[i:j] else 0.0)
                    break
        if found := DATE.match(value, i):
            yield i, found.end(), 4.6


def alphabet(run: str) -> int:
    """How many characters a brute-force search of the run tries at each place."""
    kinds = ((str.isdigit, 10), (str.islower, 26), (str.isupper, 26), (lambda c: not c.isalnum(), 33))
    return sum(size for belongs, size in kinds if any(map(belongs, run))) or 26


def guess_cost(value: str, ranks: dict[str, int] = RANKS) -> float:
    """Logarithm (base 10) of the fewest guesses over all segmentations of the whole ``value``.

    Walks and repeats of any length grow by one step or unit at a time, so the work is linear.
    """
    size, each = len(value), math.log10(alphabet(value))
    by_end: dict[int, list] = {}
    for start, end, guesses in pieces(value, ranks):
        by_end.setdefault(end, []).append((start, guesses))
    cost = [0.0] * (size + 1)
    low, steps, walk = value.lower(), 1, math.inf
    repeats = [[math.inf] * (size + 1) for _ in range(LONGEST_UNIT + 1)]
    # a further piece multiplies the orders in which pieces can be tried
    after = lambda start: cost[start] + (0.3 if start else 0.0)
    for end in range(1, size + 1):
        ways = [cost[end - 1] + each, *(after(start) + guesses for start, guesses in by_end.get(end, ()))]
        steps = steps + 1 if end > 1 and (low[end - 2], low[end - 1]) in STEPS else 1
        walk = min(walk, after(end - 3) + WALK) if steps >= 3 else math.inf
        for unit in range(1, LONGEST_UNIT + 1):
            least = unit * (3 if unit == 1 else 2)
            if end >= least and value[end - least + unit : end] == value[end - least : end - unit]:
                first = after(end - least) + unit * math.log10(alphabet(value[end - unit : end])) + REPEAT
                repeats[unit][end] = min(repeats[unit][end - unit], first)
                ways.append(repeats[unit][end])
        cost[end] = min(*ways, walk)
    return cost[-1]


def secrets_in(text: str, ranks: dict[str, int] = RANKS) -> list[tuple[str, int, int, float]]:
    """Every secret as (kind, start, end, cost), by start and then kind; base kinds may overlap."""
    low, found = text.lower(), []
    if any(word in low for word in ("passw", "secret", "token", "api")):
        found = [("assign", *m.span(), guess_cost(m[2], ranks)) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span(), guess_cost(m[0][4:], ranks)) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span(), guess_cost(m[0], ranks)) for m in HEX.finditer(text)]
    if any(word in low for word in ("pass", "pwd", "secret", "token", "api", "credential", "bearer", "private")):
        base = sorted((start, end) for _, start, end, _ in found)
        judged = 0
        for m in CONTEXT.finditer(text):
            # a value can be a credential word with a value of its own; the rest of a judged value is none
            if m.end() < judged:
                continue
            run = VALUE.match(text, m.end())
            judged, value = run.end(), run[0].rstrip(AFTER_VALUE)
            start, end = m.end(), m.end() + len(value)
            if (cost := guess_cost(value, ranks)) >= LEAST_GUESSES and not any(a < end and start < b for a, b in base):
                found.append(("guess", start, end, cost))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("cost", T.DoubleType()),
]))


def rarer_words(ranks: Broadcast) -> Callable:
    """A task that lists what may be words, beyond those ranked, in values that seem costly without them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column("value").to_pylist():
                value = value.rstrip(AFTER_VALUE)
                if guess_cost(value, ranks.value) < LEAST_GUESSES:
                    continue
                low = value.lower()
                for letters in {m[0] for form in (low, low.translate(LOOKALIKES)) for m in re.finditer("[a-z]{3,}", form)}:
                    for at in range(0, len(letters), 4096):
                        starts = range(at, min(at + 4096, len(letters)))
                        found = {letters[i:j] for i in starts for j in range(i + 3, min(len(letters), i + LONGEST_WORD) + 1)}
                        yield pa.RecordBatch.from_pydict({"word": pa.array(found - ranks.value.keys(), pa.string())})

    return run


def word_ranks(documents: DataFrame, text: str) -> dict[str, int]:
    """Ranks of the common words and, after them, of the documents' words by how often they are used.

    Values beside credential words aren't counted, so a secret that is often copied stays costly.
    Words are runs of plain letters, as values end at other letters too. A word's rank is the last among
    the words used about as often. The driver gets the frequent words, and of all others only those that
    occur in values which would be secrets without them.
    """
    spark = documents.sparkSession
    prose = F.regexp_replace(text, f"(?i)(?:{CONTEXT.pattern})+[!-~]+", " ")
    words = documents.select(F.explode(F.regexp_extract_all(F.lower(prose), F.lit("[a-z]{3,}+"), F.lit(0))).alias("word"))
    counts = words.where(F.length("word") <= LONGEST_WORD).groupBy("word").count()
    counts = Scratch(spark, "word-counts").keep(counts.select("word", F.floor(F.log2("count") * FINENESS).cast("int").alias("often")))
    last, ranked = {}, len(RANKS)
    for row in counts.groupBy("often").agg(F.count("*").alias("words")).orderBy(F.desc("often")).collect():
        ranked += row.words
        last[row.often] = ranked
    least = min((often for often, rank in last.items() if rank <= MOST_WORDS), default=math.inf)
    frequent = {row.word: last[row.often] for row in counts.where(F.col("often") >= least).collect()} | RANKS

    values = F.regexp_extract_all(text, F.lit(f"(?i){CONTEXT.pattern}(?=([!-~]+))"), F.lit(1))
    # few bytes but much work, so the values are dealt to all tasks
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    doubtful = documents.select(F.explode(values).alias("value")).distinct().repartition(tasks, "value")
    asked = doubtful.mapInArrow(rarer_words(spark.sparkContext.broadcast(frequent)), "word string").distinct()
    return {row.word: last[row.often] for row in counts.where(F.col("often") < least).join(asked, "word").collect()} | frequent


def scan(kept: list[str], source: str, redact: str | None, ranks: Broadcast) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("kind", "start", "end", "cost")
        for batch in sliced(batches, source):
            texts = batch.column(source).to_pylist()
            found = [secrets_in(t, ranks.value) if t else [] for t in texts]
            columns = {c: batch.column(c) for c in kept}
            if redact is not None:
                columns[source] = pa.array([without(t, s, redact) for t, s in zip(texts, found, strict=True)], pa.string())
            columns["secrets"] = pa.array([[dict(zip(names, s, strict=True)) for s in row] for row in found], to_arrow_type(SPANS))
            yield pa.RecordBatch.from_pydict(columns)

    return run


def without(text: str | None, spans: list[tuple], mark: str) -> str | None:
    """The text with each run of overlapping spans replaced by ``mark``."""
    if not spans:
        return text
    out, end = [], 0
    for _, start, stop, _ in spans:
        if start >= end:
            out += [text[end:start], mark]
        end = max(end, stop)
    return "".join(out) + text[end:]


def find_secrets(documents: DataFrame, text: str = "text", redact: str | None = None) -> DataFrame:
    """``documents`` with ``secrets``: kind, start, end (code points, end exclusive) and guess cost.

    With ``redact``, that mark replaces the secrets in the text. Null and empty texts hold none.
    Repeated rows are scanned alike; a column already named ``secrets`` is replaced.
    """
    kept = [c for c in documents.columns if c not in ("secrets", text if redact is not None else None)]
    source = unused("_text", documents.columns)
    rows = documents.select(*kept, F.col(text).alias(source))
    fields = [f for f in rows.schema.fields if f.name != source or redact is not None]
    ranks = documents.sparkSession.sparkContext.broadcast(word_ranks(documents, text))
    found = rows.mapInArrow(scan(kept, source, redact, ranks), T.StructType([*fields, T.StructField("secrets", SPANS)]))
    return found.withColumnRenamed(source, text) if redact is not None else found


def span_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s.kind != "guess")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(span_text(base), 256).alias("base_sha256"), span_text(F.col("secrets")).alias("spans"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each secret by ``[secret]`` and count the characters anew."""
    return find_secrets(docs, redact="[secret]").withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)
