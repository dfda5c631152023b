"""Reports on how an account's activity compares: with its own past, with its
peers, and around the day on which it was reported.

Transactions are reduced to one row per account and day, counterparty or month
before anything is joined or ranked, so a busy account never stands whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from acctsentry import schema as S
from acctsentry.functions.numeric import cents, safe_div
from acctsentry.operators.features import RISKY_CHANNELS
from acctsentry.operators.ordering import running_totals
from acctsentry.operators.snapshots import account_snapshot

ACCT = S.ACCT
TOP_RECIPIENTS = 5


def _in_january(day: str = "tx_date") -> Column:
    return F.col(day) >= S.JANUARY_FIRST_DAY


def _money(cents_sum: Column) -> Column:
    return F.coalesce(cents_sum, F.lit(0)).cast("double") / 100.0


def new_counterparty_activity(txn: DataFrame, acct_list: DataFrame) -> DataFrame:
    """Per account with January transfers, how many there are and which shares
    have a counterparty that is new to the account (none of its earlier rows
    names it), at another bank (not in ``acct_list``), or both.

    One row per account and counterparty tells both months apart, so the
    transactions are read once.
    """
    january = _in_january()
    pairs = txn.where("own_trans_acct IS NOT NULL").groupBy(ACCT, "own_trans_acct").agg(
        F.count_if(january).alias("n"), F.count_if(~january).alias("earlier")
    )
    own = acct_list.select(F.col(ACCT).alias("own_trans_acct")).distinct().withColumn("inside", F.lit(True))
    known = pairs.where("n > 0").join(own, "own_trans_acct", "left")
    new, elsewhere = F.col("earlier") == 0, F.col("inside").isNull()

    def share(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0)) / F.sum("n")

    return known.groupBy(ACCT).agg(
        F.sum("n").alias("transfers"),
        F.count_if(new).alias("new_counterparties"),
        share(new).alias("new_counterparty_ratio"),
        share(elsewhere).alias("cross_bank_ratio"),
        share(new & elsewhere).alias("new_cross_bank_ratio"),
    )


def dormant_reactivation_watch(txn: DataFrame, acct_list: DataFrame) -> DataFrame:
    """Accounts reactivated after dormancy of which the number of January rows,
    their amount or those on risky channels are more than twice December's."""
    flag = F.col("cancel_no_contact")
    december = F.max(F.when(F.col("snap_ym") == S.DECEMBER_SNAPSHOT, flag))
    accounts = acct_list.groupBy(ACCT).agg(F.max(flag).alias("flag"), (december == 0).alias("newly_reactivated")).where("flag = 1")
    january, risky = _in_january(), F.col("channel_code").cast("string").isin(*RISKY_CHANNELS)
    months = txn.groupBy(ACCT).agg(
        *[F.count_if(when).alias(f"{m}_rows") for m, when in (("dec", ~january), ("jan", january))],
        *[_money(F.sum(F.when(when, cents("tx_amt")))).alias(f"{m}_amount") for m, when in (("dec", ~january), ("jan", january))],
        *[F.count_if(when & risky).alias(f"{m}_risky") for m, when in (("dec", ~january), ("jan", january))],
    )
    measures = ("rows", "amount", "risky")
    jumps = {f"{m}_jump": F.col(f"jan_{m}") > 2 * F.greatest(F.col(f"dec_{m}"), F.lit(0)) for m in measures}
    found = months.join(accounts, ACCT).withColumns(jumps).where("rows_jump OR amount_jump OR risky_jump")
    return found.select(ACCT, *[f"{month}_{m}" for m in measures for month in ("dec", "jan")], *jumps, "newly_reactivated")


def inflow_against_income_peers(txn: DataFrame, acct_list: DataFrame, cust_profile: DataFrame) -> DataFrame:
    """Each January account's inflow with the median of, and its rank among, the
    accounts whose owners have the same income level.

    Accounts with equal inflow are counted first, and these counts summed up in
    ranges of the order, so a level may hold any number of accounts.  A level's
    median and ranks follow from how many accounts lie below each inflow.
    """
    inflow = txn.where(_in_january()).groupBy(ACCT).agg(_money(F.sum(F.when(F.col("drcr") == 1, cents("tx_amt")))).alias("inflow"))
    month = F.col("snap_ym") == S.JANUARY_SNAPSHOT
    level = cust_profile.where(month).groupBy(S.CUST).agg(F.max("yearlyincomelevel").alias("yearlyincomelevel"))
    owners = account_snapshot(acct_list.where(month)).select(ACCT, S.CUST)
    # A key without nulls: text of the level, empty for none.
    peers = F.coalesce(F.col("yearlyincomelevel").cast("string"), F.lit("")).alias("peers")
    accounts = inflow.join(owners, ACCT, "left").join(level, S.CUST, "left").select(ACCT, "yearlyincomelevel", "inflow", peers).checkpoint()
    values = running_totals(accounts.groupBy("peers", "inflow").agg(F.count(F.lit(1)).alias("n")), [("peers", True), ("inflow", True)], {"upto": F.col("n")}).checkpoint()
    levels = values.groupBy("peers").agg(F.sum("n").alias("peer_accounts"), F.min(F.col("upto") - F.col("n")).alias("before"))
    placed = values.join(levels, "peers").withColumns({"below": F.col("upto") - F.col("n") - F.col("before"), "upto": F.col("upto") - F.col("before")})

    def at(place: Column) -> Column:
        return F.max(F.when((F.col("below") < place) & (place <= F.col("upto")), F.col("inflow")))

    half = F.call_function("div", F.col("peer_accounts"), F.lit(2))
    middle = placed.groupBy("peers").agg(((at(F.col("peer_accounts") - half) + at(half + 1)) / 2).alias("peer_median"))
    ranked = placed.select("peers", "inflow", "peer_accounts", safe_div(F.col("below"), F.col("peer_accounts") - 1).alias("share_below"))
    return accounts.join(ranked, ["peers", "inflow"]).join(middle, "peers").select(
        ACCT, "yearlyincomelevel", "inflow", "peer_accounts", "peer_median", "share_below"
    )


def reported_account_case_files(txn: DataFrame, acct_list: DataFrame, alert_list: DataFrame, top: int = TOP_RECIPIENTS) -> DataFrame:
    """One row per reported account: when it was reported, money in and out up
    to that day and after it, its ``top`` recipients by amount, and the other
    accounts that share a customer with it.

    Recipients are ranked one row each, and each task passes on only the best
    of an account, so an account may have any number of them.
    """
    reports = alert_list.groupBy(ACCT).agg(F.min("data_dt").alias("first_report_day"), F.count_distinct("data_dt").alias("report_days"))
    days = txn.groupBy(ACCT, "tx_date", "drcr").agg(F.sum(cents("tx_amt")).alias("amount")).join(reports, ACCT)
    before = F.col("tx_date") <= F.col("first_report_day")
    sides = {f"{way}_{name}": F.when((F.col("drcr") == code) & when, F.col("amount")) for name, when in (("before", before), ("after", ~before)) for way, code in (("in", 1), ("out", 0))}
    money = days.groupBy(ACCT).agg(*[F.sum(value).alias(name) for name, value in sides.items()])

    paid = txn.where("drcr = 0 AND own_trans_acct IS NOT NULL").join(reports.select(ACCT), ACCT, "left_semi")
    paid = paid.groupBy(ACCT, "own_trans_acct").agg(F.coalesce(F.sum(cents("tx_amt")), F.lit(0)).alias("amount"))
    place = F.row_number().over(Window.partitionBy(ACCT).orderBy(F.desc("amount"), "own_trans_acct"))
    best = paid.withColumn("place", place).where(F.col("place") <= top)
    one = F.struct("place", F.col("own_trans_acct").alias(ACCT), _money(F.col("amount")).alias("amount"))
    recipients = best.groupBy(ACCT).agg(F.sort_array(F.collect_list(one)).alias("best"))
    recipients = recipients.select(ACCT, F.transform("best", lambda r: F.struct(r[ACCT].alias(ACCT), r["amount"].alias("amount"))).alias("top_recipients"))

    owned = acct_list.select(ACCT, S.CUST).distinct()
    shared = owned.join(reports.select(ACCT), ACCT, "left_semi").join(owned.withColumnRenamed(ACCT, "other"), S.CUST).where(F.col("other") != F.col(ACCT))
    others = shared.groupBy(ACCT).agg(F.sort_array(F.collect_set("other")).alias("other_accounts"))
    files = reports.join(money, ACCT, "left").join(recipients, ACCT, "left").join(others, ACCT, "left")
    return files.select(
        ACCT, "first_report_day", "report_days", *[_money(F.col(name)).alias(name) for name in sides],
        F.coalesce("top_recipients", F.array().cast(f"array<struct<{ACCT}:string,amount:double>>")).alias("top_recipients"),
        F.coalesce("other_accounts", F.array().cast("array<string>")).alias("other_accounts"),
    )
