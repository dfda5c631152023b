"""Evaluating scores against labels and the watch list.

All set operations between the scored accounts ``U``, the watch list ``A``
and the predicted accounts ``P`` are computed from one full outer join of
per-account flags, so each count is one pass.  Curves and the ROC area use
running sums over distinct scores (:mod:`acctsentry.operators.ordering`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acctsentry import schema as S
from acctsentry.functions.numeric import safe_div
from acctsentry.operators.ordering import interpolated_quantiles, running_totals, top_rows

ACCT = S.ACCT
QUARTILES = (0.25, 0.5, 0.75)
F1_EPSILON = 1e-8
SAMPLE_SIZE = 10


def watchlist_accounts(alert_list: DataFrame) -> DataFrame:
    """Distinct watch-listed accounts (exact text)."""
    return alert_list.select(ACCT).distinct()


def label_accounts(accounts: DataFrame, alert_list: DataFrame, label: str = S.LABEL) -> DataFrame:
    """Add ``label`` = 1 for accounts on the watch list, else 0."""
    listed = watchlist_accounts(alert_list).withColumn("_on_list", F.lit(1))
    return accounts.join(listed, ACCT, "left").withColumn(label, F.coalesce(F.col("_on_list"), F.lit(0))).drop(
        "_on_list"
    )


def label_from_watchlist(txn: DataFrame, alert_list: DataFrame) -> DataFrame:
    """Per transaction, 1 if its account is on the watch list, else 0."""
    labelled = label_accounts(txn.select(S.ROW_ID, ACCT), alert_list)
    return labelled.select(S.ROW_ID, ACCT, F.col(S.LABEL).cast("int").alias(S.LABEL))


def _ratio0(num: Column, den: Column) -> Column:
    return F.coalesce(safe_div(num, den), F.lit(0.0))


def _f1(precision: Column, recall: Column) -> Column:
    return _ratio0(F.lit(2.0) * precision * recall, precision + recall)


def _set_flags(scores: DataFrame, alert_list: DataFrame, threshold: float, prob: str) -> DataFrame:
    scored = scores.select(ACCT, (F.col(prob) > F.lit(threshold)).alias("_pred"), F.lit(True).alias("_in_u"))
    listed = watchlist_accounts(alert_list).withColumn("_in_a", F.lit(True))
    return scored.join(listed, ACCT, "full_outer").select(
        ACCT,
        F.coalesce("_in_u", F.lit(False)).alias("in_u"),
        F.coalesce("_in_a", F.lit(False)).alias("in_a"),
        F.coalesce("_pred", F.lit(False)).alias("in_p"),
    )


def account_confusion(scores: DataFrame, alert_list: DataFrame, threshold: float, prob: str = "fraud_prob") -> DataFrame:
    """TP = |A and P|, FP = |P - A|, FN = |A - P| (unscored listed accounts
    included), TN = |U - A - P|, and the sizes of U, A and P."""
    flags = _set_flags(scores, alert_list, threshold, prob)
    u, a, p = F.col("in_u"), F.col("in_a"), F.col("in_p")
    return flags.agg(
        F.count_if(a & p).alias("true_positives"),
        F.count_if(p & ~a).alias("false_positives"),
        F.count_if(a & ~p).alias("false_negatives"),
        F.count_if(u & ~a & ~p).alias("true_negatives"),
        F.count_if(u).alias("total_accounts"),
        F.count_if(a).alias("actual_fraud_accounts"),
        F.count_if(p).alias("predicted_fraud_accounts"),
    )


def account_metrics(confusion: DataFrame) -> DataFrame:
    """Precision, recall and F1 from confusion counts; 0 when undefined."""
    tp, fp, fn = F.col("true_positives"), F.col("false_positives"), F.col("false_negatives")
    precision = _ratio0(tp, tp + fp)
    recall = _ratio0(tp, tp + fn)
    return confusion.select(
        precision.alias("precision"), recall.alias("recall"), _f1(precision, recall).alias("f1_score")
    )


def error_samples(
    scores: DataFrame, alert_list: DataFrame, threshold: float, prob: str = "fraud_prob", k: int = SAMPLE_SIZE
) -> DataFrame:
    """The first ``k`` missed fraud accounts and false alarms by account,
    with how many of each kind are not shown."""
    flags = _set_flags(scores, alert_list, threshold, prob)
    parts = []
    for kind, cond in (("missed", F.col("in_a") & ~F.col("in_p")), ("false_alarm", F.col("in_p") & ~F.col("in_a"))):
        rows = flags.where(cond).select(ACCT)
        total = rows.agg(F.count(F.lit(1)).alias("_total")).withColumn("_k", F.lit(1))
        top = top_rows(rows, [(ACCT, True)], k).withColumn("_k", F.lit(1))
        parts.append(
            top.join(total, "_k").select(
                F.lit(kind).alias("kind"),
                F.col("pos").cast("int").alias("pos"),
                ACCT,
                F.col("_total"),
            )
        )
    both = parts[0].unionByName(parts[1])
    shown = F.least(F.col("_total"), F.lit(k)).cast("long")
    return both.select("kind", "pos", ACCT, (F.col("_total") - shown).alias("remaining"))


def classification_counts(labelled: DataFrame, threshold: float, prob: str = "fraud_prob", label: str = S.LABEL):
    """tn, fp, fn, tp at ``prob > threshold`` with the derived metrics."""
    pred = F.col(prob) > F.lit(threshold)
    y = F.col(label) == 1
    counts = labelled.agg(
        F.count_if(~pred & ~y).alias("tn"),
        F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & y).alias("fn"),
        F.count_if(pred & y).alias("tp"),
    )
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    precision = _ratio0(tp, tp + fp)
    recall = _ratio0(tp, tp + fn)
    return counts.select(
        "tn",
        "fp",
        "fn",
        "tp",
        _ratio0(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        _f1(precision, recall).alias("f1"),
    )


def _score_groups(labelled: DataFrame, prob: str, label: str) -> DataFrame:
    return labelled.groupBy(F.col(prob).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
    )


def roc_auc(labelled: DataFrame, prob: str = "fraud_prob", label: str = S.LABEL) -> DataFrame:
    """Exact ROC area: the share of (positive, negative) pairs ranked
    correctly, ties counting one half; null if a class is empty.

    Scores are grouped first; the negatives below each score are a running
    sum over the distinct scores in ascending order.
    """
    groups = _score_groups(labelled, prob, label)
    running = running_totals(groups, [("score", True)], {"_neg_upto": F.col("neg")})
    pairs = running.agg(
        F.sum(F.col("pos").cast("double") * (F.col("_neg_upto") - F.col("neg") / F.lit(2.0))).alias("_good"),
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
    )
    n_pos = F.coalesce(F.col("n_pos"), F.lit(0)).cast("long")
    n_neg = F.coalesce(F.col("n_neg"), F.lit(0)).cast("long")
    return pairs.select(
        F.when((n_pos > 0) & (n_neg > 0), F.col("_good") / (n_pos.cast("double") * n_neg.cast("double"))).alias("auc"),
        n_pos.alias("n_pos"),
        n_neg.alias("n_neg"),
    )


def pr_curve(labelled: DataFrame, prob: str = "fraud_prob", label: str = S.LABEL) -> DataFrame:
    """Precision, recall and F1 of ``score >= t`` at every distinct score t."""
    groups = _score_groups(labelled, prob, label)
    running = running_totals(
        groups,
        [("score", False)],
        {"_tp": F.col("pos"), "_k": F.col("pos") + F.col("neg")},
    )
    total_pos = groups.agg(F.coalesce(F.sum("pos"), F.lit(0)).alias("_all_pos")).withColumn("_j", F.lit(1))
    joined = running.withColumn("_j", F.lit(1)).join(F.broadcast(total_pos), "_j")
    precision = F.col("_tp") / F.col("_k")
    recall = _ratio0(F.col("_tp"), F.col("_all_pos"))
    return joined.select(
        F.col("score").cast("double").alias("threshold"),
        precision.alias("precision"),
        recall.alias("recall"),
        (F.lit(2.0) * precision * recall / (precision + recall + F.lit(F1_EPSILON))).alias("f1"),
    )


def pick_threshold(curve: DataFrame) -> tuple[float, float] | None:
    """The curve threshold with the best F1 (lowest threshold on ties) and
    that F1, or None for an empty curve."""
    best = curve.orderBy(F.col("f1").desc(), F.col("threshold").asc()).limit(1).collect()
    if not best:
        return None
    return float(best[0]["threshold"]), float(best[0]["f1"])


def best_f1_threshold(labelled: DataFrame, prob: str = "fraud_prob", label: str = S.LABEL):
    """Best-F1 threshold of the curve, then metrics of ``score > threshold``.

    Returns (one-row DataFrame, threshold).  The threshold is also returned
    as a number so that it can be saved for scoring.
    """
    picked = pick_threshold(pr_curve(labelled, prob, label))
    spark = labelled.sparkSession
    if picked is None:
        schema = "threshold double, curve_f1 double, precision double, recall double, f1 double"
        return spark.createDataFrame([], schema), None
    threshold, curve_f1 = picked
    metrics = classification_counts(labelled, threshold, prob, label)
    out = metrics.select(
        F.lit(threshold).alias("threshold"),
        F.lit(curve_f1).alias("curve_f1"),
        "precision",
        "recall",
        "f1",
    )
    return out, threshold


def score_summary(
    scores: DataFrame, prob: str = "fraud_prob", key: str = ACCT, group: str | None = None
) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max.

    Moments come from one partial aggregation; quartiles from
    :func:`interpolated_quantiles`, which numbers rows in parallel ranges.
    """
    keys = [group] if group else []
    moments = scores.groupBy(*keys).agg(
        F.count(F.col(prob)).alias("count"),
        F.avg(prob).alias("mean"),
        F.stddev_samp(prob).alias("std"),
        F.min(prob).alias("min"),
        F.max(prob).alias("max"),
    )
    present = scores.where(F.col(prob).isNotNull())
    quant = interpolated_quantiles(present, prob, key, QUARTILES, group)
    joined = moments.join(quant, keys, "left") if group else join_one_row(moments, quant)
    return joined.select(
        *keys,
        "count",
        "mean",
        "std",
        "min",
        F.col("q0").alias("q25"),
        F.col("q1").alias("median"),
        F.col("q2").alias("q75"),
        "max",
    )


def join_one_row(a: DataFrame, b: DataFrame) -> DataFrame:
    """Join two one-row frames side by side."""
    return a.withColumn("_j", F.lit(1)).join(b.withColumn("_j", F.lit(1)), "_j", "left").drop("_j")


def score_summary_by_class(scores: DataFrame, alert_list: DataFrame, prob: str = "fraud_prob") -> DataFrame:
    """Score summaries of scored accounts on and off the watch list; both
    rows always present (an empty class has count 0 and null statistics)."""
    labelled = label_accounts(scores.select(ACCT, prob), alert_list, "_listed")
    labelled = labelled.withColumn("on_watchlist", F.col("_listed") == 1)
    per_class = score_summary(labelled, prob, ACCT, "on_watchlist")
    spark = scores.sparkSession
    classes = spark.createDataFrame([(True,), (False,)], "on_watchlist boolean")
    out = classes.join(per_class, "on_watchlist", "left")
    return out.select(
        "on_watchlist",
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        "mean",
        "std",
        "min",
        "q25",
        "median",
        "q75",
        "max",
    ).orderBy(F.col("on_watchlist").desc())


def approx_score_summary(row_scores: DataFrame, prob: str = "p", accuracy: int = 10000) -> DataFrame:
    """Count, mean, min, max and approximate quartiles in one bounded pass.

    ``percentile_approx`` keeps a fixed-size sketch per partition, with a
    rank error of about ``1 / accuracy`` of the count.
    """
    q = F.percentile_approx(prob, list(QUARTILES), accuracy)
    agg = row_scores.agg(
        F.count(F.col(prob)).alias("count"),
        F.avg(prob).alias("mean"),
        F.min(prob).alias("min"),
        q.alias("_q"),
        F.max(prob).alias("max"),
    )
    return agg.select(
        "count",
        "mean",
        "min",
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q75"),
        "max",
    )


REPORT_STATS_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("on_watchlist", T.BooleanType()),
            T.StructField("count", T.LongType()),
            T.StructField("mean", T.DoubleType()),
            T.StructField("std", T.DoubleType()),
            T.StructField("min", T.DoubleType()),
            T.StructField("q25", T.DoubleType()),
            T.StructField("median", T.DoubleType()),
            T.StructField("q75", T.DoubleType()),
            T.StructField("max", T.DoubleType()),
        ]
    )
)


def evaluation_report(
    scores: DataFrame, alert_list: DataFrame, threshold: float, prob: str = "fraud_prob", k: int = SAMPLE_SIZE
) -> DataFrame:
    """One nested record: confusion counts, metrics, set sizes, score
    summaries by class and the error samples."""
    confusion = account_confusion(scores, alert_list, threshold, prob)
    metrics = account_metrics(confusion)
    by_class = score_summary_by_class(scores, alert_list, prob)
    stats_cols = ["on_watchlist", "count", "mean", "std", "min", "q25", "median", "q75", "max"]
    stats = by_class.agg(
        F.sort_array(F.collect_list(F.struct((~F.col("on_watchlist")).alias("_o"), F.struct(*stats_cols).alias("s"))))
        .alias("_stats")
    ).select(F.transform("_stats", lambda x: x["s"]).alias("fraud_scores_stats"))
    samples = error_samples(scores, alert_list, threshold, prob, k)

    def sample_cols(kind: str, name: str) -> DataFrame:
        rows = samples.where(F.col("kind") == kind)
        return rows.agg(
            F.transform(F.sort_array(F.collect_list(F.struct("pos", ACCT))), lambda x: x[ACCT]).alias(
                f"{name}_sample"
            ),
            F.coalesce(F.max("remaining"), F.lit(0)).cast("long").alias(f"{name}_more"),
        )

    report = join_one_row(
        join_one_row(
            join_one_row(
                join_one_row(
                    confusion.select(
                        F.struct("true_positives", "false_positives", "false_negatives", "true_negatives").alias(
                            "confusion_matrix"
                        ),
                        F.struct("total_accounts", "actual_fraud_accounts", "predicted_fraud_accounts").alias(
                            "dataset_stats"
                        ),
                    ),
                    metrics.select(F.struct("precision", "recall", "f1_score").alias("metrics")),
                ),
                stats,
            ),
            sample_cols("missed", "missed_fraud"),
        ),
        sample_cols("false_alarm", "false_alarm"),
    )
    return report.select(
        "confusion_matrix",
        "metrics",
        "dataset_stats",
        F.col("fraud_scores_stats").cast(REPORT_STATS_TYPE).alias("fraud_scores_stats"),
        F.coalesce("missed_fraud_sample", F.array().cast("array<string>")).alias("missed_fraud_sample"),
        "missed_fraud_more",
        F.coalesce("false_alarm_sample", F.array().cast("array<string>")).alias("false_alarm_sample"),
        "false_alarm_more",
    )


def threshold_sweep(scores: DataFrame, alert_list: DataFrame, prob: str = "fraud_prob") -> DataFrame:
    """Alert volume and watch-list precision, recall and F1 of the rule
    ``score > t`` at every distinct score ``t`` (and at -1, where every
    scored account is flagged).

    Listed accounts that were never scored always count as missed.  The
    counts above each threshold are running sums over the distinct scores
    in descending order, minus the threshold's own group.
    """
    listed = watchlist_accounts(alert_list).withColumn("_in_a", F.lit(True))
    scored = scores.select(ACCT, F.col(prob).alias("score")).join(listed, ACCT, "left")
    groups = scored.groupBy("score").agg(
        F.count_if(F.col("_in_a").isNotNull()).alias("pos"), F.count_if(F.col("_in_a").isNull()).alias("neg")
    )
    floor = groups.sparkSession.createDataFrame([(-1.0, 0, 0)], "score double, pos long, neg long")
    groups = groups.unionByName(floor.select(F.col("score").cast(groups.schema["score"].dataType), "pos", "neg"))
    running = running_totals(groups, [("score", False)], {"_tp_upto": F.col("pos"), "_fp_upto": F.col("neg")})
    n_listed = listed.agg(F.count(F.lit(1)).alias("_listed"))
    joined = join_one_row(running, n_listed)
    tp = F.col("_tp_upto") - F.col("pos")
    fp = F.col("_fp_upto") - F.col("neg")
    precision = _ratio0(tp, tp + fp)
    recall = _ratio0(tp, F.col("_listed"))
    return joined.select(
        F.col("score").cast("double").alias("threshold"),
        (tp + fp).cast("long").alias("alerts"),
        tp.cast("long").alias("true_positives"),
        fp.cast("long").alias("false_positives"),
        precision.alias("precision"),
        recall.alias("recall"),
        _f1(precision, recall).alias("f1"),
    )
