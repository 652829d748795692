"""Personal data in texts: proven formats, and further candidates chosen by boosted trees.

Generous patterns propose spans that may overlap. Boosted trees judge each by its format and the text
around it. They learn from proven phones and emails, rewritten in their own context the way people write
them without a country code or in disguise, and from numbers whose form or context shows another use.
Thresholds are calibrated on examples kept out of the training. Everything runs as column expressions:
the trained trees become one too, so no row leaves its partition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frothguard.llm.storage import Scratch

# Possessive repeats and starts at the edge of a run keep these linear on very long runs.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
LOOSE_NUMBER = r"(?<![0-9A-Za-z])[(+]?[0-9](?:[\x20()./-]{0,2}[0-9]){6,24}+(?![0-9A-Za-z])"
LOOSE_EMAIL = r"(?i)\b[a-z0-9._-]{2,64}+\x20?(?:@|[(\[]at[)\]])\x20?[a-z0-9-]{2,64}+(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[a-z]{2,24}+){1,4}+"
KINDS = ("email", "ip", "card", "phone", "other")
CONTEXT = r"(?i)(mail|contact|phone|tel|mobil|call|fax|card|visa|account|iban|passport|ssn|kontakt|karte|tarjeta|carte|address)"
# Words, signs and forms that show another use of a number: orders, amounts, dates, versions.
OTHER_USE = (
    r"(?i)(?:(?<![\p{L}])(?:order|invoice|version|isbn|issn|serial|item|batch|ticket|total|price|amount|bestellung|rechnung|pedido|factura|commande|facture)"
    r"(?:\x20(?:no|nr|number))?[\x20.:#]{0,3}|[$€£]\x20?)$"
)
UNIT = r"^\x20?(?:[%$€£]|(?:kg|km|mm|cm|ms|kb|mb|gb|eur|usd)(?![a-z]))"
DATE_OR_VERSION = (
    r"^(?:(?:19|20)[0-9]{2}([-/.])[01]?[0-9]\1[0-3]?[0-9](?![0-9])|[0-3]?[0-9]([-/.])[0-3]?[0-9]\2(?:19|20)[0-9]{2}(?![0-9])|[0-9]+(?:\.[0-9]+){3}$)"
)

TRAINING_ROWS = 20_000  # the trees are fitted on at most so many examples
TREES, DEPTH = 10, 3
PRECISION = 0.995
CHUNK = 256


def running_starts(lengths: Column) -> Column:
    """The sum of all lengths before each one, in chunks, so long arrays take no quadratic time."""
    begin = F.array(F.lit(0))
    scan = lambda part: F.aggregate(part, begin, lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))
    count = F.ceil(F.size(lengths) / CHUNK).cast("int")
    parts = F.transform(F.sequence(F.lit(0), F.greatest(count - 1, F.lit(0))), lambda c: scan(F.slice(lengths, c * CHUNK + 1, CHUNK)))
    # a chunk's last value is its total; the rest are starts within it
    both = F.struct(parts.alias("parts"), scan(F.transform(parts, lambda p: F.element_at(p, -1))).alias("before"))
    joined = F.transform(F.array(both), lambda b: F.flatten(F.transform(
        b.parts, lambda p, k: F.transform(F.slice(p, 1, F.size(p) - 1), lambda v: v + F.get(b.before, k))
    )))
    return F.element_at(joined, 1)


def spans(text: Column, pattern: str, kind: str) -> Column:
    """Leftmost matches that don't overlap: kind, start, end, value and the text on both sides."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    lengths = F.flatten(F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, value: F.array(F.length(gap), F.length(value))))
    both = F.struct(found.alias("found"), gaps.alias("gaps"), running_starts(lengths).alias("starts"))
    made = F.transform(F.array(both), lambda b: F.transform(b.found, lambda value, i: F.struct(
        F.lit(kind).alias("kind"),
        F.get(b.starts, 2 * i + 1).cast("long").alias("start"),
        (F.get(b.starts, 2 * i + 1) + F.length(value)).cast("long").alias("end"),
        value.alias("value"),
        F.right(F.get(b.gaps, i), F.lit(24)).alias("before"),
        F.left(F.get(b.gaps, i + 1), F.lit(8)).alias("after"),
    )))
    return F.element_at(made, 1)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def proven(span: Column) -> Column:
    """Whether a match of one of the four formats is valid."""
    count = F.length(digits(span.value))
    small = F.forall(F.split(span.value, r"\."), lambda p: F.coalesce(F.regexp_replace(p, "^0+", "").try_cast("int"), F.when(F.regexp_replace(p, "^0+", "") == "", 0).otherwise(256)) <= 255)
    return (
        F.when(span.kind == "ip", small)
        .when(span.kind == "card", count.between(13, 19) & F.call_function("luhn_check", digits(span.value)))
        .when(span.kind == "phone", count.between(9, 15))
        .otherwise(True)
    )


def features(span: Column) -> Column:
    number = lambda condition: condition.cast("double")
    rest = lambda signs: (F.length(span.value) - F.length(F.translate(span.value, signs, ""))).cast("double")
    return F.array(
        F.length(span.value).cast("double"),
        F.length(digits(span.value)).cast("double"),
        rest(" "), rest("-"), rest("."), rest("()[]/"), rest("@"),
        number(span.value.startswith("+")),
        number(F.call_function("luhn_check", digits(span.value))),
        number(span.before.rlike(CONTEXT)),
        number(span.before.rlike(r"[\p{L}] ?$")),
        number(span.before.rlike(r"[=:#\"'] ?$")),
        number(span.after.rlike(r"^[\"'%$]")),
        F.length(digits(F.concat(span.before, span.after))).cast("double"),
        number(span.value.rlike(r"\.\x20")),
    )


def find_candidates(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with the arrays ``proven`` and ``loose``; texts without a sign of either have none."""
    body = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast("array<struct<kind: string, start: bigint, end: bigint, value: string, before: string, after: string>>")
    numeric = body.rlike(r"[0-9][^\p{L}]{5}")
    when = lambda sign, pattern, kind: F.when(sign & body.rlike(pattern), spans(body, pattern, kind)).otherwise(none)
    base = F.concat(
        when(body.contains("@"), EMAIL, "email"), when(numeric, IP, "ip"), when(body.rlike("[0-9]"), CARD, "card"), when(body.contains("+"), PHONE, "phone")
    )
    loose = F.concat(when(numeric, LOOSE_NUMBER, "other"), when(body.rlike(r"(?i)@|[(\[]at[)\]]"), LOOSE_EMAIL, "other"))
    kept = [c for c in documents.columns if c not in ("proven", "loose")]
    return documents.select(*kept, F.filter(base, proven).alias("proven"), loose.alias("loose"))


def overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o.start < span.end) & (span.start < o.end))


def tree_score(node: object, x: Column) -> Column:
    """A trained tree as nested conditions on the feature array."""
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(F.get(x, F.lit(split.featureIndex())) <= split.threshold(), tree_score(node.leftChild(), x)).otherwise(tree_score(node.rightChild(), x))


def is_address(span: Column) -> Column:
    """Whether a loose span is an email address rather than a number."""
    return span.value.rlike(r"(?i)@|[(\[]at[)\]]")


def other_use(span: Column) -> Column:
    """Whether the form or context of a loose number shows that it is no personal data."""
    long_run = span.value.rlike("^(?!00)[0-9]{13,}$") & ~F.call_function("luhn_check", digits(span.value))
    return ~is_address(span) & (span.before.rlike(OTHER_USE) | span.after.rlike(UNIT) | span.value.rlike(DATE_OR_VERSION) | long_run)


def rewritten(span: Column) -> Column:
    """Examples made from a proven phone or email: its loose forms, and like forms of another use."""
    example = lambda value, label, before=span.before: F.struct(
        F.struct(value.alias("value"), before.alias("before"), span.after.alias("after")).alias("span"), F.lit(label).alias("label")
    )
    # the last ten digits are the national number
    national = F.right(digits(span.value), F.lit(10))
    number = lambda form: F.regexp_replace(national, "^([0-9]*)([0-9]{3})([0-9]{4})$", form)
    phone = F.array(
        *[example(number(form), 1.0) for form in ("($1) $2-$3", "$1-$2-$3", "$1.$2.$3", "$1 $2 $3")],
        example(national, 1.0, F.lit(" phone ")),
        example(national, 0.0, F.lit(" and ")),
        example(F.left(national, F.lit(8)), 0.0, F.lit(" and ")),
        example(F.regexp_replace(national, "^.(.)(..)(..).*$", "20$1$1-$2-$3"), 0.0),
        example(F.regexp_replace(national, r"(?<=[0-9])(?=(?:[0-9]{3})+$)", "."), 0.0),
    )
    address = lambda at, dot: F.regexp_replace(F.regexp_replace(span.value, r"\.(?=[^@]*$)", dot), "@", at)
    email = F.array(
        *[example(address(at, dot), 1.0) for at, dot in ((" (at) ", " (dot) "), (" [at] ", " [dot] "), ("(at)", "(dot)"), ("(at)", "."), (" @ ", "."))],
        # a place after "@" that ends its sentence
        example(address(" @ ", ". "), 0.0), example(address("@", ". "), 0.0),
    )
    return F.when(span.kind == "phone", phone).when(span.kind == "email", email)


def learn_selector(candidates: DataFrame) -> Callable[[Column], Column]:
    """A condition that selects loose spans, learned from rewritten proven spans and numbers of other use.

    Examples are told apart by a hash of the value they stem from, so copies never stand on both
    sides. Numbers and addresses have a threshold each; a kind without a precise enough one, or all
    of them without both sorts of examples, selects nothing.
    """
    known = F.filter("proven", lambda s: s.kind.isin("phone", "email"))
    made = candidates.select(F.explode(known).alias("s")).select(F.xxhash64("s.value").alias("part"), F.inline(rewritten(F.col("s"))))
    others = F.filter("loose", lambda s: other_use(s) & ~overlaps(s, F.col("proven")))
    seen = candidates.select(F.explode(others).alias("s")).select(
        F.xxhash64("s.value").alias("part"), F.struct("s.value", "s.before", "s.after").alias("span"), F.lit(0.0).alias("label")
    )
    examples = made.unionByName(seen)
    rows = examples.select("part", "label", features(F.col("span")).alias("x"), is_address(F.col("span")).alias("address"))
    sample = rows.where("part % 2 = 0").orderBy("part").limit(TRAINING_ROWS).select("label", array_to_vector("x").alias("features")).cache()
    nothing = lambda span: F.lit(False)
    if sample.select("label").distinct().count() < 2:
        sample.unpersist()
        return nothing
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(sample)
    sample.unpersist()
    roots = [(weight, tree._java_obj.rootNode()) for tree, weight in zip(model.trees, model.treeWeights, strict=True)]
    score = lambda x: sum((tree_score(root, x) * weight for weight, root in roots), F.lit(0.0))

    steps = 40  # margins from -2 to 2
    bins = rows.where("part % 2 <> 0").select("address", F.floor((score(F.col("x")) + 2) * steps / 4).alias("bin"), "label")
    tally = bins.groupBy("address", "bin").agg(F.count("*").alias("n"), F.sum("label").alias("hits")).orderBy(F.desc("bin")).collect()
    least = {}
    for address in (True, False):
        total, hits = 0, 0.0
        for row in (r for r in tally if r.address == address):
            total, hits = total + row.n, hits + row.hits
            # one more miss than was seen stands for the luck of few examples
            if hits / (total + 1) >= PRECISION:
                least[address] = row.bin * 4 / steps - 2
    if not least:
        return nothing
    bound = lambda span: F.when(is_address(span), F.lit(least.get(True))).otherwise(F.lit(least.get(False)))
    return lambda span: ~other_use(span) & F.coalesce(score(features(span)) >= bound(span).cast("double"), F.lit(False))


def find_personal_data(spark: SparkSession, documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` without the text, with ``spans``: kind, start, end and value, by kind and start.

    Spans count code points, end exclusive. Every proven email, ip, card and phone is reported;
    spans of the kind ``other`` are the trees' choice and overlap none of them. Null and empty texts
    have no spans, and repeated rows stay. A column already named ``spans`` is replaced.
    """
    kept = [c for c in documents.columns if c not in (text, "spans")]
    # numbered, so that none of the caller's names can clash
    numbered = documents.select(F.col(text).alias("text"), *[F.col(c).alias(f"kept_{i}") for i, c in enumerate(kept)])
    found = Scratch(spark, "personal-data").keep(find_candidates(numbered).drop("text"))
    selected = learn_selector(found)
    more = F.filter("loose", lambda s: ~overlaps(s, F.col("proven")) & selected(s))
    plain = lambda spans: F.transform(spans, lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end"), s.value.alias("value")))
    # all added spans are of one kind, so this orders numbers and addresses by start
    spans = found.withColumn("spans", F.concat(plain(F.col("proven")), F.array_sort(plain(more))))
    return spans.select(*[F.col(f"kept_{i}").alias(c) for i, c in enumerate(kept)], "spans")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(spark, spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    base = F.filter("spans", lambda s: s.kind != "other")
    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
