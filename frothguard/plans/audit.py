"""Error audit of the best cross-validated experiment.

The best experiment is the one with the highest mean fold PR-AUC (then mean
F1, then name). Its out-of-fold scores are annotated at its pooled F1-tuned
threshold; the audit then looks at the hours around its largest errors, scores
them for sensor faults (z-scores against correctly predicted hours) and late
labels (neighbouring labels that agree with the prediction), and finds the
feature ranges where errors concentrate.

Neighbour windows run per circuit ordered by date; a circuit holds at most one
row per hour of the span, so every window partition is small. Top-k lists use
ordered limits (distributed top-k), never a global sort into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frothguard.columns import FEATURES, LABEL, TARGET
from frothguard.operators import metrics as mt
from frothguard.operators.contrast import rank_sum_contrast
from frothguard.operators.quantiles import (
    QUARTILE_EDGES, approx_percentiles, bin_bounds, bin_of, exact_percentiles, long_form, quantile_edges,
)
from frothguard.operators.rollup import modelling_table
from frothguard.operators.scores import annotate, scored_hours
from frothguard.plans.experiments import fold_metrics, ranked_experiments, summarise
from frothguard.sources.sinks import output_dir, write_csv, write_parquet
from frothguard.sources.tables import read_raw_readings, read_risk_scores, read_table

REPORT_COLUMNS = ["circuit_id", "date", TARGET, LABEL, "experiment", "score", "threshold", "pred", "is_correct",
                  "margin", "error_type"]
NEIGHBOUR_REACH = 3
CANDIDATES = 80


class Audit:
    """Shared, persisted inputs of the audit jobs for one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.modelling = modelling_table(read_raw_readings(spark, data_dir)).persist()
        self.scored = scored_hours(read_risk_scores(spark, data_dir), self.modelling).persist()
        self._report = None
        self._enriched = None
        self._candidates = None
        self._best = None

    def best_experiment(self) -> tuple[str, float]:
        """Name and pooled F1-tuned threshold of the best experiment.

        Both are single values, resolved once so that every audit plan refers
        to them as literals instead of re-planning the fold metrics.
        """
        if self._best is None:
            folds = fold_metrics(self.scored)
            ranks = ranked_experiments(summarise(folds, read_table(self.spark, self.data_dir, "experiment_settings")))
            row = ranks.filter(F.col("rank") == 1).select("experiment").first()
            if row is None:
                self._best = ("", 0.5)
            else:
                name = row["experiment"]
                mine = self.scored.filter(F.col("experiment") == F.lit(name))
                t = mt.best_threshold(mine, ["experiment"], "f1").first()["threshold"]
                self._best = (name, float(t))
        return self._best

    def report(self) -> DataFrame:
        if self._report is None:
            name, threshold = self.best_experiment()
            best = self.scored.filter(F.col("experiment") == F.lit(name))
            out = annotate(best, F.lit(threshold))
            self._report = out.withColumnRenamed("y", LABEL).select(*REPORT_COLUMNS).persist()
        return self._report

    def with_features(self, df: DataFrame) -> DataFrame:
        return df.join(self.modelling.select("circuit_id", "date", *FEATURES), ["circuit_id", "date"])

    def enriched(self) -> DataFrame:
        if self._enriched is None:
            self._enriched = neighbour_context(self.report()).persist()
        return self._enriched

    def candidates(self) -> DataFrame:
        if self._candidates is None:
            self._candidates = review_candidates(self.with_features(self.enriched()), self.with_features(self.report())).persist()
        return self._candidates


def wrong_by_margin(df: DataFrame, k: int, largest: bool) -> DataFrame:
    margin = F.col("margin").desc() if largest else F.col("margin").asc()
    return df.filter(~F.col("is_correct")).orderBy(margin, "circuit_id", "date").limit(k)


def neighbour_context(report: DataFrame, reach: int = NEIGHBOUR_REACH) -> DataFrame:
    """Earlier and later targets, labels and scores within the circuit, neighbour
    means of the up to 2*reach surrounding rows, and the late-label flag."""
    w = Window.partitionBy("circuit_id").orderBy("date")
    cols = {}
    for name, src in (("target", TARGET), ("risk", LABEL), ("proba", "score")):
        for k in range(1, reach + 1):
            cols[f"{name}_prev_{k}"] = F.lag(src, k).over(w)
        for k in range(1, reach + 1):
            cols[f"{name}_next_{k}"] = F.lead(src, k).over(w)
    before = w.rowsBetween(-reach, -1)
    after = w.rowsBetween(1, reach)

    def around_mean(c: str):
        total = F.coalesce(F.sum(c).over(before), F.lit(0)) + F.coalesce(F.sum(c).over(after), F.lit(0))
        count = F.count(c).over(before) + F.count(c).over(after)
        return F.when(count > 0, total.cast("double") / count)

    cols["neighbor_risk_rate_pm3"] = around_mean(LABEL)
    cols["neighbor_target_mean_pm3"] = around_mean(TARGET)
    out = report.withColumns(cols)
    rate = F.col("neighbor_risk_rate_pm3")
    delay = ((F.col("error_type") == "FP") & (rate >= 0.5)) | ((F.col("error_type") == "FN") & (rate <= 0.5))
    return out.withColumn("target_vs_neighbor_mean", F.col(TARGET) - F.col("neighbor_target_mean_pm3")).withColumn(
        "possible_label_delay", F.coalesce(delay, F.lit(False)))


def time_context(report: DataFrame, k: int = CANDIDATES, reach: int = NEIGHBOUR_REACH) -> DataFrame:
    """Rows at positions -reach..reach around each of the k largest errors, per circuit."""
    positioned = report.withColumn("_pos", F.row_number().over(Window.partitionBy("circuit_id").orderBy("date")))
    centres = wrong_by_margin(positioned, k, largest=True).select(
        "circuit_id", F.col("_pos").alias("_centre_pos"), F.col("date").alias("center_date"),
        F.col("error_type").alias("center_error_type"), F.col("margin").alias("center_margin"))
    steps = centres.withColumn("relative_step", F.explode(F.sequence(F.lit(-reach), F.lit(reach))))
    steps = steps.withColumn("_pos", F.col("_centre_pos") + F.col("relative_step"))
    out = positioned.join(F.broadcast(steps), ["circuit_id", "_pos"])
    return out.select(
        "circuit_id", "center_date", F.col("relative_step").cast("int"), "date", TARGET, LABEL, "score", "pred",
        "error_type", "margin", "center_error_type", "center_margin")


def review_candidates(enriched_rows: DataFrame, report_rows: DataFrame, k: int = CANDIDATES) -> DataFrame:
    """The k largest errors with z-score and late-label diagnostics."""
    correct = report_rows.filter(F.col("is_correct"))
    moments = correct.agg(*[F.avg(f).alias(f"m{i}") for i, f in enumerate(FEATURES)],
                          *[F.stddev_pop(f).alias(f"s{i}") for i, f in enumerate(FEATURES)])
    top = wrong_by_margin(enriched_rows, k, largest=True)
    with_m = top.crossJoin(F.broadcast(moments))
    zs = []
    for i, f in enumerate(FEATURES):
        usable = F.col(f"s{i}").isNotNull() & (F.col(f"s{i}") != 0)
        z = F.when(usable & F.col(f).isNotNull(), F.abs((F.col(f) - F.col(f"m{i}")) / F.col(f"s{i}")))
        zs.append(F.struct(z.alias("z"), F.lit(-i).alias("neg_pos"), F.lit(f).alias("feature")))
    zarr = F.filter(F.array(*zs), lambda s: s["z"].isNotNull())
    scored = with_m.withColumn("_z", zarr).withColumn("_best", F.array_max(F.transform(
        F.col("_z"), lambda s: F.struct(s["z"].alias("z"), s["neg_pos"].alias("neg_pos"), s["feature"].alias("feature")))))
    out = scored.select(
        "circuit_id", "date", TARGET, LABEL, "pred", "score", "error_type", "margin",
        F.col("_best.feature").alias("max_abs_z_feature"),
        F.coalesce(F.col("_best.z"), F.lit(0.0)).alias("max_abs_z"),
        F.size(F.filter(F.col("_z"), lambda s: s["z"] >= 3)).cast("int").alias("feature_values_outside_3sigma"),
        (F.coalesce(F.col("_best.z"), F.lit(0.0)) >= 3).alias("possible_sensor_anomaly"),
        "possible_label_delay",
    )
    return out


def _contrast_cells(a: DataFrame, b: DataFrame, columns: list[str]) -> DataFrame:
    tagged = a.withColumn("side", F.lit("A")).unionByName(b.withColumn("side", F.lit("B")))
    return long_form(tagged, ["side"], columns)


def error_contrast(report_features: DataFrame, k: int, min_per_side: int, columns: list[str]) -> DataFrame:
    large = wrong_by_margin(report_features, k, largest=True).select(*columns)
    near = wrong_by_margin(report_features, k, largest=False).select(*columns)
    return rank_sum_contrast(_contrast_cells(large, near, columns), min_per_side, buckets=None)


def segment_concentration(rows: DataFrame, exact: bool = True) -> DataFrame:
    """Errors per quartile bin of every feature with 4 or more distinct values."""
    cells = long_form(rows, ["is_correct", "margin", "error_type", LABEL], FEATURES)
    present = cells.filter(F.col("value").isNotNull())
    distinct = present.groupBy("feature").agg(F.count_distinct("value").alias("_d")).filter(F.col("_d") >= 4)
    present = present.join(F.broadcast(distinct.select("feature")), "feature", "left_semi")
    wrong = rows.filter(~F.col("is_correct")).select("margin")
    if exact:
        pct = exact_percentiles(present, ["feature"], "value", QUARTILE_EDGES)
        cutoff = exact_percentiles(wrong.withColumn("_all", F.lit(1)), ["_all"], "margin", [0.75])
    else:
        inner = approx_percentiles(present, ["feature"], "value", [0.25, 0.5, 0.75])
        ends = present.groupBy("feature").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
        ends = ends.select("feature", F.explode(F.array(
            F.struct(F.lit(0.0).alias("q"), F.col("_lo").alias("percentile")),
            F.struct(F.lit(1.0).alias("q"), F.col("_hi").alias("percentile")))).alias("_e")).select("feature", "_e.q", "_e.percentile")
        pct = inner.unionByName(ends)
        cutoff = approx_percentiles(wrong, [], "margin", [0.75])
    edges = quantile_edges(pct, ["feature"])
    cut = cutoff.select(F.col("percentile").alias("_cut"))
    # without errors there is no cutoff, and every bin still has its row
    binned = present.join(F.broadcast(edges), "feature").join(F.broadcast(cut), F.lit(True), "left").withColumn(
        "bin", bin_of(F.col("value"), F.col("edges"))).filter(F.col("bin").isNotNull())
    wrong_flag = ~F.col("is_correct")
    per = binned.groupBy("feature", "bin").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(wrong_flag).alias("_wrong"),
        F.count_if(wrong_flag & (F.col("margin") >= F.col("_cut"))).alias("_large"),
        F.count_if(F.col("error_type") == "FP").alias("fp_count"),
        F.count_if(F.col("error_type") == "FN").alias("fn_count"),
        F.avg(F.col(LABEL).cast("double")).alias("positive_rate"),
        F.first("edges").alias("_edges"),
    )
    low, high = bin_bounds(F.col("_edges"), F.col("bin"))
    return per.select(
        "feature", "bin", low.alias("bin_low"), high.alias("bin_high"), "rows",
        (F.col("_wrong") / F.col("rows")).alias("error_rate"),
        (F.col("_large") / F.col("rows")).alias("large_margin_error_rate"),
        "fp_count", "fn_count", "positive_rate",
    )


# Jobs -----------------------------------------------------------------------

def error_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Best experiment's annotated scores; writes error lists, contrast and confusion matrix."""
    audit = Audit(spark, data_dir)
    report = audit.report()
    folder = output_dir(report, "error_report", out_dir)
    write_csv(wrong_by_margin(report, 50, largest=False), f"{folder}/near_threshold_errors")
    write_csv(wrong_by_margin(report, 50, largest=True), f"{folder}/large_margin_errors")
    write_csv(near_vs_large_table(audit), f"{folder}/near_vs_large_errors")
    matrix = mt.confusion(report.withColumnRenamed(LABEL, "y"), [], F.col("pred"))
    write_csv(matrix.select(
        F.explode(F.array(
            F.struct(F.lit("actual_0").alias("actual"), F.col("tn").alias("pred_0"), F.col("fp").alias("pred_1")),
            F.struct(F.lit("actual_1").alias("actual"), F.col("fn").alias("pred_0"), F.col("tp").alias("pred_1")))).alias("r")
    ).select("r.*"), f"{folder}/confusion_matrix")
    return report


def near_vs_large_table(audit: Audit) -> DataFrame:
    out = error_contrast(audit.with_features(audit.report()), 50, 3, FEATURES)
    return out.select(
        "feature", F.col("median_b").alias("near_wrong_median"), F.col("median_a").alias("large_wrong_median"),
        (F.col("median_a") - F.col("median_b")).alias("median_diff_large_minus_near"),
        F.col("p").alias("mannwhitney_p"), F.col("delta").alias("cliffs_delta_large_vs_near"))


def near_vs_large_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_vs_large_table(Audit(spark, data_dir))


def enriched_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return Audit(spark, data_dir).enriched()


def error_time_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_context(Audit(spark, data_dir).report())


def error_segment_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    audit = Audit(spark, data_dir)
    return segment_concentration(audit.with_features(audit.report()))


def approx_error_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    audit = Audit(spark, data_dir)
    return segment_concentration(audit.with_features(audit.report()), exact=False)


def near_vs_large_context_table(audit: Audit) -> DataFrame:
    columns = FEATURES + ["neighbor_risk_rate_pm3", "target_vs_neighbor_mean"]
    out = error_contrast(audit.with_features(audit.enriched()), CANDIDATES, 5, columns)
    return out.select(
        "feature", F.col("median_a").alias("large_margin_median"), F.col("median_b").alias("near_threshold_median"),
        (F.col("median_a") - F.col("median_b")).alias("median_diff_large_minus_near"),
        F.col("p").alias("mannwhitney_p"), F.col("delta").alias("cliffs_delta"))


def near_vs_large_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_vs_large_context_table(Audit(spark, data_dir))


def error_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Review candidates; writes the enriched scores, time context, concentration and contrast."""
    audit = Audit(spark, data_dir)
    folder = output_dir(audit.modelling, "error_audit", out_dir)
    write_parquet(audit.enriched(), f"{folder}/enriched_scores")
    write_parquet(time_context(audit.report()), f"{folder}/error_time_context")
    write_parquet(segment_concentration(audit.with_features(audit.report())), f"{folder}/error_segment_concentration")
    write_parquet(near_vs_large_context_table(audit), f"{folder}/near_vs_large_context")
    return write_parquet(audit.candidates(), f"{folder}/review_candidates")


def review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Audit(spark, data_dir).candidates()
    d, s = F.col("possible_label_delay"), F.col("possible_sensor_anomaly")
    return c.agg(F.count(F.lit(1)).alias("candidates"), F.count_if(d).alias("label_delay"),
                 F.count_if(s).alias("sensor_anomaly"), F.count_if(d & s).alias("both"), F.count_if(d | s).alias("flagged"))


def review_queue(spark: SparkSession, data_dir: str, top: int = 50) -> DataFrame:
    c = Audit(spark, data_dir).candidates()
    order = Window.orderBy(F.col("possible_label_delay").desc(), F.col("possible_sensor_anomaly").desc(),
                           F.col("margin").desc(), "circuit_id", "date")
    return c.withColumn("queue_rank", F.row_number().over(order).cast("int")).filter(F.col("queue_rank") <= top).select(
        "queue_rank", "circuit_id", "date", "error_type", "margin", "max_abs_z_feature", "max_abs_z",
        "possible_label_delay", "possible_sensor_anomaly")


def context_drilldown(spark: SparkSession, data_dir: str, top: int = 30) -> DataFrame:
    ctx = time_context(Audit(spark, data_dir).report()).persist()
    centres = ctx.select("circuit_id", "center_date", "center_margin").distinct().orderBy(
        F.col("center_margin").desc(), "circuit_id", "center_date").limit(top).select("circuit_id", "center_date")
    return ctx.join(F.broadcast(centres), ["circuit_id", "center_date"], "left_semi")


def sample_errors(spark: SparkSession, data_dir: str, n: int = 30, seed: int = 42) -> DataFrame:
    """A repeatable uniform sample of n errors: order by a seeded hash of the row key."""
    wrong = Audit(spark, data_dir).report().filter(~F.col("is_correct"))
    key = F.xxhash64(F.lit(seed), F.col("circuit_id"), F.col("date"))
    return wrong.orderBy(key, "circuit_id", "date").limit(n)


def flagged_hours(modelling: DataFrame, candidates: DataFrame) -> DataFrame:
    flagged = candidates.filter(F.col("possible_label_delay") | F.col("possible_sensor_anomaly")).select(
        "circuit_id", "date").distinct().withColumn("_flag", F.lit(True))
    return modelling.select("circuit_id", "date", LABEL).join(F.broadcast(flagged), ["circuit_id", "date"], "left").select(
        "circuit_id", "date", LABEL, F.coalesce(F.col("_flag"), F.lit(False)).alias("expert_review_flag"))


def review_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    audit = Audit(spark, data_dir)
    return flagged_hours(audit.modelling, audit.candidates()).drop(LABEL)


def exclude_suspects(spark: SparkSession, data_dir: str, cut: str = "2026-05-01 00:00:00") -> DataFrame:
    audit = Audit(spark, data_dir)
    flags = flagged_hours(audit.modelling, audit.candidates())
    train = flags.filter(F.col("date") < F.to_timestamp(F.lit(cut)))
    return train.filter(~F.col("expert_review_flag")).select("circuit_id", "date", LABEL)


def feature_class_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature contrasted between high-silica and normal hours, Holm-adjusted."""
    from frothguard.plans.experiments import holm
    m = modelling_table(read_raw_readings(spark, data_dir)).persist()
    tagged = m.withColumn("side", F.when(F.col(LABEL) == 1, "A").otherwise("B"))
    out = rank_sum_contrast(long_form(tagged, ["side"], FEATURES), 3)
    table = out.select(
        "feature", F.col("n_a").alias("positive_n"), F.col("n_b").alias("negative_n"),
        F.col("median_a").alias("positive_median"), F.col("median_b").alias("negative_median"),
        (F.col("median_a") - F.col("median_b")).alias("median_diff_pos_minus_neg"),
        F.col("mean_a").alias("positive_mean"), F.col("mean_b").alias("negative_mean"),
        F.col("p").alias("mannwhitney_p"), F.col("delta").alias("cliffs_delta"))
    return holm(table, "mannwhitney_p", "mannwhitney_p_holm")


