"""Per-account feature reports over a folder of extract tables.

Each function takes a session and the folder holding the Parquet tables and
returns the report as a DataFrame.  Reports that the bank keeps as tables
(cleaned customers, the account master, training rows) are written under
the session's checkpoint folder and read back, so their work runs once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctsentry import schema as S
from acctsentry.operators import features as FT
from acctsentry.operators import snapshots as SN
from acctsentry.operators.evaluation import label_accounts
from acctsentry.operators.ranking import top_risk_accounts_rules as top_rules
from acctsentry.session import job_dir
from acctsentry.sources.tables import Tables


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def december_rows(txn: DataFrame) -> DataFrame:
    """Transactions of the December extract (late November postings included)."""
    return txn.where(F.col("tx_date") <= F.lit(S.DECEMBER_LAST_DAY))


def january_rows(txn: DataFrame) -> DataFrame:
    """Transactions of the January extract."""
    return txn.where(F.col("tx_date") >= F.lit(S.JANUARY_FIRST_DAY))


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return the written table."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def amount_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.amount_stats(_t(spark, tables_dir).txn_detail)


def balance_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.balance_usage(_t(spark, tables_dir).txn_detail)


def large_tx_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.large_tx_ratio(_t(spark, tables_dir).txn_detail)


def amount_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.amount_zscore(_t(spark, tables_dir).txn_detail)


def night_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.night_activity(_t(spark, tables_dir).txn_detail)


def tx_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.tx_intervals(_t(spark, tables_dir).txn_detail)


def daily_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.daily_frequency(_t(spark, tables_dir).txn_detail)


def risky_channel_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.risky_channel_usage(_t(spark, tables_dir).txn_detail)


def channel_diversity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.channel_diversity(_t(spark, tables_dir).txn_detail)


def main_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.main_channel(_t(spark, tables_dir).txn_detail)


def channel_switch_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.channel_switch_ratio(_t(spark, tables_dir).txn_detail)


def counterparty_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.counterparty_counts(_t(spark, tables_dir).txn_detail)


def top_counterparty_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.top_counterparty_share(_t(spark, tables_dir).txn_detail)


def counterparty_diversity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.counterparty_diversity(_t(spark, tables_dir).txn_detail)


def approx_counterparty_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.approx_counterparty_counts(_t(spark, tables_dir).txn_detail)


def device_reuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.device_reuse(_t(spark, tables_dir).txn_detail)


def account_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return FT.account_markers(t.txn_detail, t.acct_list)


def risk_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return FT.risk_score(t.txn_detail, t.acct_list)


def top_risk_accounts_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return top_rules(FT.risk_score(t.txn_detail, t.acct_list))


def account_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return FT.account_features(t.txn_detail, t.acct_list)


def expand_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return FT.expand_features(t.txn_detail, FT.account_features(t.txn_detail, t.acct_list))


def normalize_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.normalize_time(_t(spark, tables_dir).txn_detail)


def assemble_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return SN.assemble_transactions(t.txn_detail, t.acct_list, t.cust_profile)


def customer_snapshot_cleanse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned customer table, written and read back."""
    cleaned = SN.customer_snapshot_cleanse(_t(spark, tables_dir).cust_profile)
    return write_parquet(cleaned, job_dir(spark, "customer_snapshot"))


def training_rows(txn: DataFrame, acct_list: DataFrame, alert_list: DataFrame) -> DataFrame:
    """One row per December account: 32 features, label and row weight."""
    dec = december_rows(txn)
    feats = FT.account_features(dec, acct_list)
    weights = dec.groupBy(S.ACCT).agg(F.count(F.lit(1)).alias("row_weight"))
    labelled = label_accounts(feats, alert_list)
    return labelled.join(weights, S.ACCT, "inner").select(
        S.ACCT, *S.FEATURES, F.col(S.LABEL).cast("int").alias(S.LABEL), F.col("row_weight").cast("long")
    )


def account_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account training table, written and read back."""
    t = _t(spark, tables_dir)
    rows = training_rows(t.txn_detail, t.acct_list, t.alert_list)
    return write_parquet(rows, job_dir(spark, "account_training_rows"))


def merge_account_snapshots(spark: SparkSession, tables_dir: str, master: DataFrame | None = None) -> DataFrame:
    """Upsert each snapshot month, oldest first, into a written account master,
    starting from ``master`` if one is given.

    Every month is merged into the master written by the previous step and
    the result written as a new version, so a failed step can be re-run from
    the last written master.
    """
    acct = _t(spark, tables_dir).acct_list
    months = sorted(r["snap_ym"] for r in acct.select("snap_ym").distinct().collect())
    base = job_dir(spark, "account_master")
    for i, month in enumerate(months):
        merged = SN.merge_account_snapshots(master, acct.where(F.col("snap_ym") == F.lit(month)))
        master = write_parquet(merged, f"{base}/v{i:04d}")
    if master is None:
        master = spark.createDataFrame([], SN.master_schema())
    return SN.flag_latest(master, master.agg(F.max("last_snap_ym")).first()[0])
