"""Binary classification metrics over scored tables, fully distributed.

Scored input has one row per prediction: a group column (the model), the
true ``label`` (0/1), the hard ``prediction`` and the score ``s`` =
P(phishing). Every metric is a partially aggregated ``groupBy``. The ROC AUC
needs running totals in score order; instead of one window over all scores
of a model (one task), scores are first collapsed to distinct values, cut
into coarse bins of equal width in log odds (a confident model's scores
crowd near 0 and 1, but not there), and offsets per bin come from a small table of
bin totals. The per-bin windows then only see the distinct scores of one bin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COARSE_BINS = 4096


def confusion(scored: DataFrame, group: str = "model_name", prediction: Column | None = None) -> DataFrame:
    """tp, fp, fn, tn and n per group, phishing (1) as the positive class."""
    pred = prediction if prediction is not None else F.col("prediction")
    pos, neg = F.col("label") == 1, F.col("label") == 0
    hit, miss = pred == 1.0, pred == 0.0
    return scored.groupBy(group).agg(
        F.count_if(pos & hit).alias("tp"), F.count_if(neg & hit).alias("fp"),
        F.count_if(pos & miss).alias("fn"), F.count_if(neg & miss).alias("tn"),
        F.count(F.lit(1)).alias("n"))


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def rates(counts: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and F1 from confusion counts (0 if undefined)."""
    tp, fp, fn, tn, n = (F.col(c) for c in ("tp", "fp", "fn", "tn", "n"))
    return counts.withColumns({
        "accuracy": _ratio(tp + tn, n),
        "precision": _ratio(tp, tp + fp),
        "recall": _ratio(tp, tp + fn),
        "f1": _ratio(2 * tp, 2 * tp + fp + fn),
    })


def score_curve(scored: DataFrame, group: str = "model_name", score: str = "s") -> DataFrame:
    """Distinct scores per group with label counts and exact running totals.

    Columns: group, s, pos, neg (rows at this score), neg_below (negatives
    with a strictly smaller score), rank (0-based dense rank of the score),
    and the group's totals P, N and D (distinct scores).
    """
    per_score = scored.groupBy(group, F.col(score).alias("s")).agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    s = F.col("s")
    odds = F.ln(F.try_divide(s, 1 - s))
    # Doubles between 0 and 1 have log odds below 37 and, but for minute ones, above -40.
    inner = F.least(F.greatest(F.floor((odds + 40) * (COARSE_BINS / 80)), F.lit(0)), F.lit(COARSE_BINS - 1))
    bin_of = F.when(s <= 0, -1).when(s >= 1, COARSE_BINS).otherwise(inner).cast("int")
    per_score = per_score.withColumn("bin", bin_of)
    bins = per_score.groupBy(group, "bin").agg(
        F.sum("neg").alias("bin_neg"), F.sum("pos").alias("bin_pos"), F.count(F.lit(1)).alias("bin_d"))
    # At most COARSE_BINS + 2 rows per group: a bounded table, safe to broadcast.
    before = Window.partitionBy(group).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(group)
    offsets = bins.select(
        group, "bin",
        F.coalesce(F.sum("bin_neg").over(before), F.lit(0)).alias("neg_off"),
        F.coalesce(F.sum("bin_d").over(before), F.lit(0)).alias("rank_off"),
        F.sum("bin_pos").over(whole).alias("P"), F.sum("bin_neg").over(whole).alias("N"),
        F.sum("bin_d").over(whole).alias("D"))
    within = Window.partitionBy(group, "bin").orderBy("s")
    inside = within.rowsBetween(Window.unboundedPreceding, -1)
    return (per_score.join(F.broadcast(offsets), [group, "bin"])
            .select(group, "s", "pos", "neg",
                    (F.col("neg_off") + F.coalesce(F.sum("neg").over(inside), F.lit(0))).alias("neg_below"),
                    (F.col("rank_off") + F.row_number().over(within) - 1).alias("rank"),
                    "P", "N", "D"))


def auc_exact(scored: DataFrame, group: str = "model_name", score: str = "s") -> DataFrame:
    """Exact ROC AUC per group, ties counted half; groups lacking a class are left out."""
    curve = score_curve(scored, group, score)
    return (curve.groupBy(group).agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("num"),
        F.first("P").alias("P"), F.first("N").alias("N"))
        .where((F.col("P") > 0) & (F.col("N") > 0))
        .select(group, (F.col("num") / (F.col("P").cast("double") * F.col("N"))).alias("auc")))


def auc_binned(scored: DataFrame, group: str = "model_name", score: str = "s", num_bins: int = 1000) -> DataFrame:
    """ROC AUC from a curve through at most about ``num_bins`` score thresholds.

    Distinct scores are cut into consecutive runs of equal size (exactly one
    score per run when there are no more than ``num_bins``); the curve goes
    through the point after each run, and the area is summed by trapezoids.
    """
    curve = score_curve(scored, group, score)
    chunk = F.greatest(F.lit(1), F.ceil(F.col("D") / F.lit(num_bins)))
    runs = (curve.withColumn("run", F.floor(F.col("rank") / chunk))
            .groupBy(group, "run").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"),
                                       F.first("P").alias("P"), F.first("N").alias("N")))
    # Descending thresholds: points (fpr, tpr) after each run; at most num_bins per group.
    desc = Window.partitionBy(group).orderBy(F.desc("run"))
    pts = runs.select(group, "P", "N",
                      F.sum("pos").over(desc).alias("tp"), F.sum("neg").over(desc).alias("fp"),
                      F.col("pos").alias("dpos"), F.col("neg").alias("dneg"))
    area = (F.col("dneg") / F.col("N")) * ((F.col("tp") - F.col("dpos") / 2.0) / F.col("P"))
    return (pts.where((F.col("P") > 0) & (F.col("N") > 0)).groupBy(group)
            .agg(F.sum(area).alias("auc")))


def threshold_counts(scored: DataFrame, thresholds: list[float], group: str = "model_name",
                     score: str = "s") -> DataFrame:
    """Confusion counts per group and threshold, predicting 1 when s > t."""
    exploded = scored.select(group, "label", score,
                             F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("threshold"))
    pred = (F.col(score) > F.col("threshold")).cast("double")
    pos, neg = F.col("label") == 1, F.col("label") == 0
    return exploded.groupBy(group, "threshold").agg(
        F.count_if(pos & (pred == 1.0)).alias("tp"), F.count_if(neg & (pred == 1.0)).alias("fp"),
        F.count_if(pos & (pred == 0.0)).alias("fn"), F.count_if(neg & (pred == 0.0)).alias("tn"))


def calibration(scored: DataFrame, group: str = "model_name", score: str = "s", bins: int = 10) -> DataFrame:
    """Mean score and observed positive share in equal-width score bins."""
    b = F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).cast("int")
    return scored.groupBy(group, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(score).alias("mean_score"),
        F.avg((F.col("label") == 1).cast("double")).alias("phishing_share"))


def metrics_table(scored: DataFrame, group: str = "model_name", score: str = "s") -> DataFrame:
    """Accuracy, precision, recall, F1 and exact AUC per group."""
    counts = rates(confusion(scored, group))
    auc = auc_exact(scored, group, score)
    return (counts.join(auc, group, "left")
            .select(group, "accuracy", "precision", "recall", "f1", "auc"))
