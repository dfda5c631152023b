"""Reports for investigators over a folder of extract tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from acctsentry.operators import activity as AC
from acctsentry.operators import proximity as PX
from acctsentry.session import ensure_checkpoint_dir, output_dir
from acctsentry.sources import sinks
from acctsentry.sources.tables import Tables


def watchlist_proximity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How close every account is to reported accounts through transfers."""
    ensure_checkpoint_dir(spark)
    t = Tables(spark, tables_dir)
    return PX.watchlist_proximity(t.txn_detail, t.alert_list)


def new_counterparty_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """January transfers with counterparties that are new or at other banks."""
    t = Tables(spark, tables_dir)
    return AC.new_counterparty_activity(t.txn_detail, t.acct_list)


def dormant_reactivation_watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reactivated accounts whose January activity jumps."""
    t = Tables(spark, tables_dir)
    return AC.dormant_reactivation_watch(t.txn_detail, t.acct_list)


def inflow_against_income_peers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """January inflow ranked among accounts of the same income level."""
    ensure_checkpoint_dir(spark)
    t = Tables(spark, tables_dir)
    return AC.inflow_against_income_peers(t.txn_detail, t.acct_list, t.cust_profile)


def reported_account_case_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes one JSON record per reported account and returns them read back."""
    t = Tables(spark, tables_dir)
    files = AC.reported_account_case_files(t.txn_detail, t.acct_list, t.alert_list)
    path = output_dir(spark, "case_files")
    sinks.write_json(files, path)
    return sinks.read_json(spark, path, files.schema)
