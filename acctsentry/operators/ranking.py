"""Scoring by rule, risk ranking, high-risk lists and the answer roster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctsentry import schema as S
from acctsentry.functions.numeric import rint_round
from acctsentry.operators.ordering import add_positions, top_rows

ACCT = S.ACCT
DEFAULT_THRESHOLD = 0.5
# Weights of the model-free stand-in score: rule score and night-hour share.
STANDIN_WEIGHTS = (0.5, 0.5)


def rule_fraud_prob(features: DataFrame, weights: tuple[float, float] = STANDIN_WEIGHTS) -> DataFrame:
    """A model-free fraud score per account from its features.

    ``p`` is a weighted sum of the rule risk score and the night-hour share;
    ``fraud_prob`` is ``p`` rounded half to even to four decimals.  It ranks
    accounts when no trained model is at hand and gives evaluation jobs a
    fixed score.
    """
    w_risk, w_night = weights
    p = F.lit(w_risk) * F.col("risk_score") + F.lit(w_night) * F.col("high_risk_hour_ratio")
    return features.select(ACCT, p.alias("p"), rint_round(p, 4).alias("fraud_prob"))


def account_risk(scores: DataFrame, threshold: float, raw: str = "p") -> DataFrame:
    """One row per account: rounded score, the raw-score flag, position.

    ``is_fraud_predicted`` compares the unrounded score with the threshold,
    so it can disagree with the rounded ``fraud_prob``.  Ordered by score
    descending, then account.
    """
    ranked = scores.select(
        ACCT,
        rint_round(F.col(raw), 4).alias("fraud_prob"),
        (F.col(raw) > F.lit(threshold)).cast("int").alias("is_fraud_predicted"),
    )
    return add_positions(ranked, [("fraud_prob", False), (ACCT, True)]).orderBy("pos")


def high_risk_accounts(risk: DataFrame, threshold: float) -> DataFrame:
    """Accounts whose rounded score exceeds the threshold, with positions."""
    high = risk.where(F.col("fraud_prob") > F.lit(threshold)).select(ACCT, "fraud_prob")
    return add_positions(high, [("fraud_prob", False), (ACCT, True)]).orderBy("pos")


def risk_flag(prob: Column, threshold: float) -> Column:
    """'Y' for a high-risk score, else the empty string (never null)."""
    return F.when(prob > F.lit(threshold), F.lit("Y")).otherwise(F.lit(""))


def risk_listing(risk: DataFrame, threshold: float) -> DataFrame:
    """Every scored account with its rounded score and a Y flag."""
    listed = risk.select(ACCT, "fraud_prob", risk_flag(F.col("fraud_prob"), threshold).alias("y"))
    return add_positions(listed, [("fraud_prob", False), (ACCT, True)]).orderBy("pos")


def predicted_accounts(scores: DataFrame, threshold: float, prob: str = "fraud_prob") -> DataFrame:
    """Distinct accounts whose stored score is above the threshold."""
    return scores.where(F.col(prob) > F.lit(threshold)).select(ACCT).distinct()


def flag_roster(roster: DataFrame, scores: DataFrame, threshold: float, prob: str = "fraud_prob") -> DataFrame:
    """The roster with ``y`` = 'Y' for high-risk accounts, else ''.

    Every roster row is kept, repeats and other columns included; keys match
    exactly, so a trailing space never matches.
    """
    high = predicted_accounts(scores, threshold, prob).withColumn("_hit", F.lit(True))
    return roster.join(high, ACCT, "left").select(
        *[c for c in roster.columns if c != "y"], F.when(F.col("_hit"), F.lit("Y")).otherwise(F.lit("")).alias("y")
    )


def top_risk_accounts_rules(risk_scores: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the highest rule score, ties by account."""
    scored = risk_scores.where(F.col("risk_score").isNotNull()).select(ACCT, "risk_score")
    top = top_rows(scored, [("risk_score", False), (ACCT, True)], k)
    return top.select(F.col("pos").cast("int").alias("pos"), ACCT, "risk_score").orderBy("pos")


def branch_risk_summary(
    txn: DataFrame, risk: DataFrame, threshold: float, prob: str = "fraud_prob", by: str = "branch_no"
) -> DataFrame:
    """Per branch (or other unit ``by``, such as the teller): active
    accounts, high-risk accounts among them and their transactions, with
    shares.  Rows without a unit are left out.

    Transactions are first counted per (unit, account), a partially
    aggregated shuffle, so a unit that books most rows is spread over its
    accounts; the account flags join at that grain.
    """
    per_account = txn.where(F.col(by).isNotNull()).groupBy(by, ACCT).agg(F.count(F.lit(1)).alias("n"))
    high = risk.where(F.col(prob) > F.lit(threshold)).select(ACCT, F.lit(True).alias("_high"))
    flagged = per_account.join(high, ACCT, "left").withColumn("_high", F.coalesce("_high", F.lit(False)))
    agg = flagged.groupBy(by).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if("_high").alias("high_risk_accounts"),
        F.sum("n").alias("transactions"),
        F.coalesce(F.sum(F.when(F.col("_high"), F.col("n"))), F.lit(0)).alias("high_risk_transactions"),
    )
    return agg.select(
        by,
        "accounts",
        "high_risk_accounts",
        (F.col("high_risk_accounts") / F.col("accounts")).alias("high_risk_account_share"),
        F.col("transactions").cast("long").alias("transactions"),
        F.col("high_risk_transactions").cast("long").alias("high_risk_transactions"),
        (F.col("high_risk_transactions") / F.col("transactions")).alias("high_risk_transaction_share"),
    )
