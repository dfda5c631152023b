"""Monthly snapshots of accounts and customers, and their use on transactions.

Transactions are matched with the snapshot of their extract month.  Flags
that only feed per-account aggregates are attached at the grain
(account, month) instead of per row: a busy account then costs one row per
month in the join, whatever its transaction count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctsentry import schema as S
from acctsentry.functions.text import parse_amount_text

ACCOUNT_ATTRS = ["cancel_no_contact", "is_digital", "acct_open_dt"]
CUSTOMER_ATTRS = ["aum_amt", "date_of_birth", "yearlyincomelevel", "cnty_cd"]


def extract_month(
    tx_date: Column | str = "tx_date",
    last_december_day: int = S.DECEMBER_LAST_DAY,
    december: int = S.DECEMBER_SNAPSHOT,
    january: int = S.JANUARY_SNAPSHOT,
) -> Column:
    """Snapshot month of a booking day: the December extract up to its last
    day (late November postings included), January after it."""
    d = F.col(tx_date) if isinstance(tx_date, str) else tx_date
    return F.when(d <= F.lit(last_december_day), F.lit(december)).otherwise(F.lit(january))


def account_snapshot(acct_list: DataFrame) -> DataFrame:
    """One row per (acct_nbr, snap_ym); exact repeats of a row count once."""
    return acct_list.select(S.ACCT, S.CUST, *ACCOUNT_ATTRS, "snap_ym").dropDuplicates([S.ACCT, "snap_ym"])


def account_flag_weights(txn: DataFrame, acct_list: DataFrame) -> DataFrame:
    """Flag rows for the account markers, weighted by transaction count.

    Output columns: acct_nbr, cancel_no_contact, is_digital, n where ``n``
    is how many of the account's transactions carry those flags.
    """
    per_month = txn.groupBy(S.ACCT, extract_month().alias("snap_ym")).agg(F.count(F.lit(1)).alias("n"))
    snap = account_snapshot(acct_list).select(S.ACCT, "snap_ym", "cancel_no_contact", "is_digital")
    return per_month.join(snap, [S.ACCT, "snap_ym"], "left").select(S.ACCT, "cancel_no_contact", "is_digital", "n")


def account_flags_by_month(acct_list: DataFrame) -> DataFrame:
    """One row per account with ``flags``: its dormancy and digital flags under
    each snapshot month."""
    flags = F.struct("cancel_no_contact", "is_digital")
    months = F.map_from_entries(F.collect_list(F.struct("snap_ym", flags)))
    return account_snapshot(acct_list).groupBy(S.ACCT).agg(months.alias("flags"))


def customer_snapshot_cleanse(cust_profile: DataFrame) -> DataFrame:
    """One clean customer row per (cust_id, snap_ym).

    The asset amount is parsed from its exported text.  When the rows of a
    key agree after parsing (null equals null), their values are kept;
    otherwise ``conflict`` is true and the four values are null.
    """
    parsed = cust_profile.select(
        S.CUST,
        "snap_ym",
        parse_amount_text("aum_amt").alias("aum_amt"),
        "date_of_birth",
        "yearlyincomelevel",
        "cnty_cd",
    )
    values = F.struct(*[F.col(c) for c in CUSTOMER_ATTRS])
    grouped = parsed.groupBy(S.CUST, "snap_ym").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(values).alias("lo"),
        F.max(values).alias("hi"),
    )
    conflict = ~F.col("lo").eqNullSafe(F.col("hi"))
    return grouped.select(
        S.CUST,
        "snap_ym",
        *[F.when(~conflict, F.col(f"lo.{c}")).alias(c) for c in CUSTOMER_ATTRS],
        conflict.alias("conflict"),
        "row_count",
    )


def customer_snapshot(cust_profile: DataFrame) -> DataFrame:
    """One customer row per (cust_id, snap_ym) for joining onto transactions."""
    return customer_snapshot_cleanse(cust_profile).select(S.CUST, "snap_ym", *CUSTOMER_ATTRS)


def assemble_transactions(txn: DataFrame, acct_list: DataFrame, cust_profile: DataFrame) -> DataFrame:
    """Every transaction with the account and customer attributes of its
    month's snapshot; the row count is unchanged.

    Both dimension tables are reduced to one row per key first, so the left
    joins cannot duplicate a transaction.  Adaptive execution broadcasts a
    dimension whose shuffled size turns out small and otherwise splits the
    partitions of busy accounts.
    """
    month = extract_month().alias("_snap_ym")
    snap = account_snapshot(acct_list).select(
        F.col(S.ACCT).alias("_a_acct"), F.col("snap_ym").alias("_a_ym"), *ACCOUNT_ATTRS
    )
    cust = customer_snapshot(cust_profile).select(
        F.col(S.CUST).alias("_c_cust"), F.col("snap_ym").alias("_c_ym"), *CUSTOMER_ATTRS
    )
    base = txn.select(*S.TXN_COLUMNS, month)
    out = base.join(
        snap, (F.col(S.ACCT) == F.col("_a_acct")) & (F.col("_snap_ym") == F.col("_a_ym")), "left"
    ).join(cust, (F.col(S.CUST) == F.col("_c_cust")) & (F.col("_snap_ym") == F.col("_c_ym")), "left")
    return out.select(*S.TXN_COLUMNS, *ACCOUNT_ATTRS, *CUSTOMER_ATTRS)


MASTER_COLUMNS = [S.ACCT, S.CUST, "cancel_no_contact", "is_digital", "acct_open_dt", "first_snap_ym", "last_snap_ym"]


def merge_account_snapshots(master: DataFrame | None, snapshot: DataFrame) -> DataFrame:
    """Upsert monthly account snapshots into an account master.

    The master has one row per acct_nbr with the values of the latest
    snapshot month that holds the account (nulls included) and the first
    and last month seen.  The merge keeps, per account, the row of the
    highest month, so merging a month again, or months one at a time, gives
    the same master.  It is one aggregation by account with partial
    aggregation on both inputs.
    """
    snap = account_snapshot(snapshot).select(
        S.ACCT,
        S.CUST,
        "cancel_no_contact",
        "is_digital",
        "acct_open_dt",
        F.col("snap_ym").alias("first_snap_ym"),
        F.col("snap_ym").alias("last_snap_ym"),
    )
    combined = snap if master is None else master.select(*MASTER_COLUMNS).unionByName(snap)
    latest_values = F.struct(
        F.col(S.CUST).alias(S.CUST),
        F.col("cancel_no_contact").alias("cancel_no_contact"),
        F.col("is_digital").alias("is_digital"),
        F.col("acct_open_dt").alias("acct_open_dt"),
    )
    merged = combined.groupBy(S.ACCT).agg(
        F.max_by(latest_values, F.col("last_snap_ym")).alias("v"),
        F.min("first_snap_ym").alias("first_snap_ym"),
        F.max("last_snap_ym").alias("last_snap_ym"),
    )
    return merged.select(
        S.ACCT,
        F.col(f"v.{S.CUST}").alias(S.CUST),
        F.col("v.cancel_no_contact").alias("cancel_no_contact"),
        F.col("v.is_digital").alias("is_digital"),
        F.col("v.acct_open_dt").alias("acct_open_dt"),
        "first_snap_ym",
        "last_snap_ym",
    )


def flag_latest(master: DataFrame, newest_month: int | None) -> DataFrame:
    """Add ``in_latest``: the account is held by the newest merged month."""
    if newest_month is None:
        return master.withColumn("in_latest", F.lit(False))
    return master.withColumn("in_latest", F.col("last_snap_ym") == F.lit(newest_month))


def master_schema() -> str:
    """DDL schema of the account master."""
    return (
        "acct_nbr string, cust_id string, cancel_no_contact int, is_digital int, acct_open_dt int, "
        "first_snap_ym int, last_snap_ym int"
    )
