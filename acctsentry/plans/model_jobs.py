"""Model jobs: train on December, score January, answer and evaluate.

Each function takes a session and the folder of extract tables.  A trained
model lives in its own fresh folder under ``fraud_model/<tables key>`` in
the checkpoint base; every training run appends one line naming its folder
to the ``runs`` log beside it, written after the model and its settings, so
a reader only ever sees complete runs.  Scoring jobs load the latest run and
train one first if there is none.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctsentry import schema as S
from acctsentry.operators import drift as DR
from acctsentry.operators import evaluation as EV
from acctsentry.operators import features as FT
from acctsentry.operators import ingest as IN
from acctsentry.operators import model as M
from acctsentry.operators import ranking as RK
from acctsentry.plans.feature_reports import december_rows, january_rows, training_rows
from acctsentry.session import checkpoint_base, ensure_checkpoint_dir, output_dir
from acctsentry.sources import sinks
from acctsentry.sources.csv_files import csv_parts
from acctsentry.sources.tables import Tables

ACCT = S.ACCT
LABEL = S.LABEL


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def model_home(spark: SparkSession, tables_dir: str) -> str:
    """Folder holding the training runs of one set of extract tables."""
    key = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_base(spark)}/fraud_model/{key}"


def december_rows_to_learn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """December accounts with their features, label and transaction count."""
    t = _t(spark, tables_dir)
    return training_rows(t.txn_detail, t.acct_list, t.alert_list)


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split of the December accounts, stratified by label, seed 42."""
    t = _t(spark, tables_dir)
    accounts = december_rows(t.txn_detail).select(ACCT).distinct()
    return M.stratified_split(EV.label_accounts(accounts, t.alert_list))


class TrainedModel:
    """A fitted classifier with its training rows, scores and threshold.

    ``accounts`` has one row per account: features, label and ``row_weight``.
    """

    def __init__(self, accounts: DataFrame):
        ensure_checkpoint_dir(accounts.sparkSession)
        accounts = accounts.checkpoint()
        split = M.stratified_split(accounts.select(ACCT, LABEL))
        self.rows = M.with_weights(accounts.join(split.drop(LABEL), ACCT, "inner"))
        self.model = M.fit_classifier(self.rows)
        self.scores = M.score_accounts(self.model, self.rows, [ACCT, "split", LABEL]).checkpoint()
        validation = self.scores.where(F.col("split") == "validation")
        self.threshold_row, threshold = EV.best_f1_threshold(validation, "p")
        self.threshold = M.DEFAULT_THRESHOLD if threshold is None else threshold

    def split_scores(self, split: str) -> DataFrame:
        return self.scores.where(F.col("split") == split)

    def save(self, spark: SparkSession, home: str) -> str:
        """Save model and settings to a fresh run folder, then log the run."""
        path = f"{home}/run-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"
        M.save_model(self.model, path, self.threshold)
        self.scores.write.mode("errorifexists").parquet(f"{path}/scores")
        log = spark.createDataFrame([(int(time.time() * 1000), path)], "saved_ms long, path string")
        log.coalesce(1).write.mode("append").parquet(f"{home}/runs")
        return path


def latest_run(spark: SparkSession, tables_dir: str) -> str | None:
    """Folder of the latest saved run, or None."""
    try:
        runs = spark.read.parquet(f"{model_home(spark, tables_dir)}/runs")
        best = runs.orderBy(F.col("saved_ms").desc(), F.col("path").desc()).limit(1).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None  # no run saved yet
    return best[0]["path"] if best else None


def saved_run(spark: SparkSession, tables_dir: str) -> str:
    """The latest saved run, training and saving one if there is none."""
    path = latest_run(spark, tables_dir)
    if path is None:
        path = TrainedModel(december_rows_to_learn(spark, tables_dir)).save(spark, model_home(spark, tables_dir))
    return path


def train_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every December account with its split and fitted fraud probability;
    the fitted model is saved as a run."""
    trained = TrainedModel(december_rows_to_learn(spark, tables_dir))
    trained.save(spark, model_home(spark, tables_dir))
    return trained.scores.select(ACCT, "split", F.col(LABEL).cast("int").alias(LABEL), F.col("p").alias("fraud_prob"))


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of each feature in the latest saved model."""
    return M.feature_importance(M.load_model(saved_run(spark, tables_dir)))


def holdout_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-split metrics of the latest saved run, at the threshold that was
    tuned on its validation split."""
    run = saved_run(spark, tables_dir)
    scores = spark.read.parquet(f"{run}/scores")
    return holdout_metrics(scores.where(F.col("split") == "test"), M.load_settings(spark, run)["threshold"])


def holdout_metrics(test: DataFrame, threshold: float) -> DataFrame:
    counts = EV.classification_counts(test, threshold, "p")
    auc = EV.roc_auc(test, "p").select("auc")
    summary = EV.score_summary(test, "p")
    return EV.join_one_row(EV.join_one_row(counts, auc), summary)


def train_fraud_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, tune the threshold on validation, save model, threshold and
    feature settings, and report the held-out metrics.

    The run also records the strongest feature correlations with the label
    and the model's importances next to the model.
    """
    trained = TrainedModel(december_rows_to_learn(spark, tables_dir))
    path = trained.save(spark, model_home(spark, tables_dir))
    M.label_correlation(trained.rows).write.mode("errorifexists").parquet(f"{path}/label_correlation")
    M.feature_importance(trained.model).write.mode("errorifexists").parquet(f"{path}/feature_importance")
    test = trained.split_scores("test")
    counts = EV.classification_counts(test, trained.threshold, "p")
    auc = EV.roc_auc(test, "p").select(F.col("auc").alias("test_auc"))
    curve = trained.threshold_row.select(F.col("curve_f1").alias("validation_f1"))
    report = EV.join_one_row(EV.join_one_row(counts, auc), curve)
    return report.select(
        F.lit(float(trained.threshold)).alias("threshold"),
        F.coalesce(F.col("validation_f1"), F.lit(0.0)).alias("validation_f1"),
        (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).cast("long").alias("test_rows"),
        F.col("precision").alias("test_precision"),
        F.col("recall").alias("test_recall"),
        F.col("f1").alias("test_f1"),
        F.coalesce(F.col("test_auc"), F.lit(0.0)).alias("test_auc"),
    )


def january_features(spark: SparkSession, tables_dir: str, settings: dict | None = None) -> DataFrame:
    """The 32 features of every account with January rows."""
    t = _t(spark, tables_dir)
    s = settings or {}
    return FT.account_features(
        january_rows(t.txn_detail),
        t.acct_list,
        night_hours=s.get("night_hours", FT.NIGHT_HOURS),
        risky_channels=s.get("risky_channels", FT.RISKY_CHANNELS),
    )


def january_scores(spark: SparkSession, tables_dir: str, run: str) -> tuple[DataFrame, float]:
    """(acct_nbr and unrounded ``p`` per January account, threshold)."""
    settings = M.load_settings(spark, run)
    model = M.load_model(run)
    ensure_checkpoint_dir(spark)
    scores = M.score_accounts(model, january_features(spark, tables_dir, settings)).checkpoint()
    return scores, settings["threshold"]


def score_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every January transaction with its account's probability and flag."""
    scores, threshold = january_scores(spark, tables_dir, saved_run(spark, tables_dir))
    rows = january_rows(_t(spark, tables_dir).txn_detail).select(S.ROW_ID, ACCT)
    return rows.join(scores, ACCT, "left").select(
        S.ROW_ID,
        ACCT,
        F.col("p").alias("fraud_prob"),
        (F.col("p") > F.lit(threshold)).cast("int").alias("is_fraud_predicted"),
    )


def _january_risk(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, float]:
    scores, threshold = january_scores(spark, tables_dir, saved_run(spark, tables_dir))
    return RK.account_risk(scores, threshold), threshold


def score_january_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score January accounts with the saved model and threshold, write the
    ranking as CSV with a header and return it read back, in rank order."""
    risk, _ = _january_risk(spark, tables_dir)
    path = output_dir(spark, "account_risk")
    sinks.write_csv(
        risk.select(ACCT, "fraud_prob", "is_fraud_predicted"),
        path,
        order=[F.col("fraud_prob").desc(), F.col(ACCT).asc()],
    )
    back = sinks.read_csv(spark, path, "acct_nbr string, fraud_prob double, is_fraud_predicted int")
    return back.orderBy(F.col("fraud_prob").desc(), F.col(ACCT).asc())


def answer_files(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, float]:
    """(flagged roster, risk listing, threshold) from the saved model."""
    risk, threshold = _january_risk(spark, tables_dir)
    roster = _t(spark, tables_dir).answer_roster
    flagged = RK.flag_roster(roster, risk, threshold)
    listing = risk.select(ACCT, "fraud_prob", RK.risk_flag(F.col("fraud_prob"), threshold).alias("y"))
    return flagged, listing, threshold


def fill_answer_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the answer file (roster with 'Y' or '') and the full risk
    listing as CSV to the output location; return the answer rows."""
    flagged, listing, _ = answer_files(spark, tables_dir)
    base = output_dir(spark, "answer")
    sinks.write_csv(flagged, f"{base}/answer")
    sinks.write_csv(
        listing.select(ACCT, sinks.decimal_text("fraud_prob").alias("fraud_prob"), "y"),
        f"{base}/risk_listing",
        order=[F.col("fraud_prob").cast("double").desc(), F.col(ACCT).asc()],
    )
    back = sinks.read_csv(spark, f"{base}/answer", "acct_nbr string, y string")
    return back.select(ACCT, F.coalesce(F.col("y"), F.lit("")).alias("y"))


def model_save_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit, save, restore in a fresh session and score January twice."""
    trained = TrainedModel(december_rows_to_learn(spark, tables_dir))
    path = trained.save(spark, model_home(spark, tables_dir))
    features = january_features(spark, tables_dir)
    before = M.score_accounts(trained.model, features).withColumnRenamed("p", "prob_before")
    fresh = spark.newSession()
    settings = M.load_settings(fresh, path)
    after = M.score_accounts(M.load_model(path), january_features(fresh, tables_dir, settings))
    return before.join(after.withColumnRenamed("p", "prob_after"), ACCT, "inner").select(
        ACCT, "prob_before", "prob_after", F.lit(float(settings["threshold"])).alias("threshold_after")
    )


def out_of_time_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: how well a model that knows only the accounts reported by the
    end of December finds, among January's other accounts, those reported later.

    Without a known account to learn from every score is 0 and the threshold
    keeps its default."""
    t = _t(spark, tables_dir)
    reports = t.alert_list.groupBy(ACCT).agg(F.min("data_dt").alias("day"))
    known, later = reports.where(F.col("day") <= S.DECEMBER_LAST_DAY), reports.where(F.col("day") > S.DECEMBER_LAST_DAY)
    accounts = training_rows(t.txn_detail, t.acct_list, known).checkpoint()
    learnt = M.stratified_split(accounts.select(ACCT, LABEL)).where((F.col("split") == "train") & (F.col(LABEL) == 1))
    others = january_features(spark, tables_dir).join(known, ACCT, "left_anti")
    if learnt.isEmpty():
        scores, threshold = others.select(ACCT, F.lit(0.0).alias("fraud_prob")), M.DEFAULT_THRESHOLD
    else:
        trained = TrainedModel(accounts)
        threshold = trained.threshold
        scores = RK.account_risk(M.score_accounts(trained.model, others), threshold).select(ACCT, "fraud_prob")
    scores = scores.checkpoint()
    confusion = EV.account_confusion(scores, later, threshold).checkpoint()
    area = EV.roc_auc(EV.label_accounts(scores, later)).select("auc")
    return EV.join_one_row(EV.join_one_row(confusion, EV.account_metrics(confusion)), area).select(
        F.lit(float(threshold)).alias("threshold"),
        F.col("total_accounts").alias("scored_accounts"),
        F.col("actual_fraud_accounts").alias("newly_reported"),
        *[F.col(f"{kind}s").alias(short) for kind, short in
          (("true_positive", "tp"), ("false_positive", "fp"), ("false_negative", "fn"), ("true_negative", "tn"))],
        "precision", "recall", F.col("f1_score").alias("f1"), "auc",
    )


def prepared_accounts(rows: DataFrame) -> DataFrame:
    """Training rows from a prepared table, whatever months it covers: an
    account's label is the highest of its rows."""
    labels = rows.groupBy(ACCT).agg(F.max(LABEL).alias(LABEL), F.count(F.lit(1)).alias("row_weight"))
    return FT.account_features_prepared(rows).join(labels, ACCT)


def train_and_score_files(spark: SparkSession, training: str, scoring: str, roster: DataFrame) -> DataFrame:
    """Trains on the prepared CSV files under ``training``, scores the accounts
    of those under ``scoring`` and returns ``acct_nbr, fraud_prob, threshold, y``.

    Every row of a file counts, whatever its date.  The model with its threshold
    and settings, the account scores and the answer file (``roster`` with its
    columns and ``y``) are written to the output location.  Fails before any
    work with the names of all columns that the files lack.
    """
    learn = [IN.conform_schema(part) for part in csv_parts(spark, training)]
    score = [IN.conform_schema(part, training=False) for part in csv_parts(spark, scoring)]
    if not learn or not score:
        raise FileNotFoundError(f"no CSV files under {training if not learn else scoring}")
    trained = TrainedModel(prepared_accounts(reduce(DataFrame.unionByName, learn)))
    base = output_dir(spark, "prepared_files")
    M.save_model(trained.model, f"{base}/run", trained.threshold)
    features = FT.account_features_prepared(reduce(DataFrame.unionByName, score))
    risk = RK.account_risk(M.score_accounts(trained.model, features), trained.threshold).checkpoint()
    out = risk.select(ACCT, "fraud_prob", F.lit(float(trained.threshold)).alias("threshold"), RK.risk_flag(F.col("fraud_prob"), trained.threshold).alias("y"))
    sinks.write_csv(out.withColumn("fraud_prob", sinks.decimal_text("fraud_prob")), f"{base}/scores",
                    order=[F.col("fraud_prob").cast("double").desc(), F.col(ACCT).asc()])
    sinks.write_csv(RK.flag_roster(roster, risk, trained.threshold), f"{base}/answer")
    return out


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and share of December transactions per fraud label."""
    t = _t(spark, tables_dir)
    accounts = december_rows(t.txn_detail).groupBy(ACCT).agg(F.count(F.lit(1)).alias("n"))
    counts = EV.label_accounts(accounts, t.alert_list).groupBy(LABEL).agg(F.sum("n").alias("row_count"))
    total = counts.agg(F.sum("row_count").alias("_all"))
    return EV.join_one_row(counts, total).select(
        F.col(LABEL).cast("int").alias(LABEL), "row_count", (F.col("row_count") / F.col("_all")).alias("share")
    )


def label_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute correlation of each feature with the label over December
    transactions, strongest first."""
    t = _t(spark, tables_dir)
    ensure_checkpoint_dir(spark)
    return M.label_correlation(training_rows(t.txn_detail, t.acct_list, t.alert_list).checkpoint())


def leakage_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features correlated with the label above 0.9 (reported, not dropped)."""
    return M.leakage_screen(label_correlation(spark, tables_dir))


def monthly_fraud_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly run: train on December and save the model, score January
    and write the risk ranking, fill and write the answer file and the risk
    listing, and evaluate the January high-risk accounts against the watch
    list (written as one JSON record).  Returns one summary row."""
    trained = TrainedModel(december_rows_to_learn(spark, tables_dir))
    run = trained.save(spark, model_home(spark, tables_dir))
    held_out = holdout_metrics(trained.split_scores("test"), trained.threshold)
    scores, threshold = january_scores(spark, tables_dir, run)
    risk = RK.account_risk(scores, threshold)
    base = output_dir(spark, "monthly_run")
    sinks.write_csv(risk.select(ACCT, "fraud_prob", "is_fraud_predicted"), f"{base}/account_risk",
                    order=[F.col("fraud_prob").desc(), F.col(ACCT).asc()])
    roster = _t(spark, tables_dir).answer_roster
    flagged = RK.flag_roster(roster, risk, threshold)
    sinks.write_csv(flagged, f"{base}/answer")
    listing = risk.select(ACCT, sinks.decimal_text("fraud_prob").alias("fraud_prob"),
                          RK.risk_flag(F.col("fraud_prob"), threshold).alias("y"))
    sinks.write_csv(listing, f"{base}/risk_listing",
                    order=[F.col("fraud_prob").cast("double").desc(), F.col(ACCT).asc()])
    rounded = risk.select(ACCT, "fraud_prob")
    report = EV.evaluation_report(rounded, _t(spark, tables_dir).alert_list, threshold)
    sinks.write_json(report, f"{base}/evaluation_report", single_file=True)
    answered = flagged.agg(F.count(F.lit(1)).alias("roster_rows"), F.count_if(F.col("y") == "Y").alias("roster_flagged"))
    summary = EV.join_one_row(
        EV.join_one_row(
            held_out.select(F.col("auc").alias("test_auc"), F.col("f1").alias("test_f1")),
            risk.agg(F.count(F.lit(1)).alias("january_accounts"),
                     F.count_if(F.col("fraud_prob") > F.lit(threshold)).alias("high_risk_accounts")),
        ),
        EV.join_one_row(answered, report.select("metrics.*")),
    )
    return summary.select(
        F.lit(float(threshold)).alias("threshold"),
        "test_auc",
        "test_f1",
        "january_accounts",
        "high_risk_accounts",
        "roster_rows",
        "roster_flagged",
        F.col("precision").alias("watchlist_precision"),
        F.col("recall").alias("watchlist_recall"),
        F.col("f1_score").alias("watchlist_f1"),
        F.lit(base).alias("output_dir"),
    )


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population stability of each of the 32 account features from the
    December training month to the January scoring month: a large index
    says the model is scoring a population unlike the one it learned."""
    t = _t(spark, tables_dir)
    ensure_checkpoint_dir(spark)
    december = FT.account_features(december_rows(t.txn_detail), t.acct_list).checkpoint()
    january = FT.account_features(january_rows(t.txn_detail), t.acct_list).checkpoint()
    return DR.feature_drift(december, january).orderBy(F.col("psi").desc(), F.col("feature"))


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts, precision, recall and F1 against the watch list of every
    candidate threshold over the January account scores of the saved
    model, for choosing an operating point by review capacity."""
    risk, _ = _january_risk(spark, tables_dir)
    sweep = EV.threshold_sweep(risk.select(ACCT, "fraud_prob"), _t(spark, tables_dir).alert_list)
    return sweep.orderBy(F.col("threshold").desc())


def branch_risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch, how many of its January accounts the saved model flags
    as high risk and how much of its January activity they carry."""
    risk, threshold = _january_risk(spark, tables_dir)
    txn = january_rows(_t(spark, tables_dir).txn_detail)
    return RK.branch_risk_summary(txn, risk, threshold).orderBy(
        F.col("high_risk_transactions").desc(), F.col("branch_no")
    )


def teller_risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per teller, over January counter transactions: accounts served,
    those the saved model flags as high risk and their share of the
    teller's work, to point reviews at tellers serving many flagged
    accounts."""
    risk, threshold = _january_risk(spark, tables_dir)
    txn = january_rows(_t(spark, tables_dir).txn_detail)
    return RK.branch_risk_summary(txn, risk, threshold, by="emp_no").orderBy(
        F.col("high_risk_transactions").desc(), F.col("emp_no")
    )
