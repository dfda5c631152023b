"""Risk rankings and watch-list evaluation over a folder of extract tables.

Without a trained model these reports use a fixed, model-free score per
account: ``p = 0.5 * risk_score + 0.5 * high_risk_hour_ratio`` from the 32
account features over all transactions, ``fraud_prob`` = ``p`` rounded half
to even to four decimals, with a threshold of 0.4.  The same evaluation
operators apply unchanged to model scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from acctsentry.operators import evaluation as EV
from acctsentry.operators import features as FT
from acctsentry.operators import ranking as RK
from acctsentry.operators.model import save_settings
from acctsentry.session import ensure_checkpoint_dir, job_dir
from acctsentry.sources.tables import Tables

RULE_THRESHOLD = 0.4


def rule_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """acct_nbr, unrounded ``p`` and rounded ``fraud_prob`` per account.

    The scores are checkpointed to the shared checkpoint folder: every
    report reads them several times (counts, range samples, the final
    pass), and one row per account is far cheaper to store than the
    transaction scan and feature aggregations are to repeat.
    """
    t = Tables(spark, tables_dir)
    ensure_checkpoint_dir(spark)
    return RK.rule_fraud_prob(FT.account_features(t.txn_detail, t.acct_list)).checkpoint()


def _alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).alert_list


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.label_accounts(rule_scores(spark, tables_dir), _alerts(spark, tables_dir))


def account_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RK.account_risk(rule_scores(spark, tables_dir), RULE_THRESHOLD)


def high_risk_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RK.high_risk_accounts(account_risk(spark, tables_dir), RULE_THRESHOLD)


def risk_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RK.risk_listing(account_risk(spark, tables_dir), RULE_THRESHOLD)


def predicted_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RK.predicted_accounts(rule_scores(spark, tables_dir), RULE_THRESHOLD)


def flag_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    roster = Tables(spark, tables_dir).answer_roster
    return RK.flag_roster(roster, rule_scores(spark, tables_dir), RULE_THRESHOLD)


def watchlist_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.watchlist_accounts(_alerts(spark, tables_dir))


def label_from_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return EV.label_from_watchlist(t.txn_detail, t.alert_list)


def account_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.account_confusion(rule_scores(spark, tables_dir), _alerts(spark, tables_dir), RULE_THRESHOLD)


def account_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.account_metrics(account_confusion(spark, tables_dir))


def error_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.error_samples(rule_scores(spark, tables_dir), _alerts(spark, tables_dir), RULE_THRESHOLD)


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.classification_counts(_labelled(spark, tables_dir), RULE_THRESHOLD)


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.roc_auc(_labelled(spark, tables_dir))


def pr_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.pr_curve(_labelled(spark, tables_dir))


def best_f1_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best-F1 threshold of the stand-in scores, saved as scoring
    settings in a fresh folder under the checkpoint base."""
    out, threshold = EV.best_f1_threshold(_labelled(spark, tables_dir))
    save_settings(job_dir(spark, "threshold"), threshold)
    return out


def score_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.score_summary(rule_scores(spark, tables_dir))


def score_summary_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.score_summary_by_class(rule_scores(spark, tables_dir), _alerts(spark, tables_dir))


def approx_score_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of the unrounded score carried by every row."""
    t = Tables(spark, tables_dir)
    scores = rule_scores(spark, tables_dir).select("acct_nbr", "p")
    row_scores = t.txn_detail.select("acct_nbr").join(scores, "acct_nbr", "left")
    return EV.approx_score_summary(row_scores, "p")


def evaluation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.evaluation_report(rule_scores(spark, tables_dir), _alerts(spark, tables_dir), RULE_THRESHOLD)
