"""Per-account behavioural features in five families.

Every family is computed from a pre-aggregated grain instead of from raw
rows in an account-keyed window, so that a merchant account holding a large
share of all rows never lands whole in one task:

* the account core (counts, sums, extremes) is one partial aggregation;
* daily counts and the gaps between transactions come from the grain
  (account, day), which has at most one row per account and calendar day;
* channel features come from (account, channel);
* counterparty features from (account, counterparty);
* the share of large amounts from (account, amount), joined to the mean in
  several parts per account;
* the channel switch count is taken in bounded segments of the row order
  (account, day, block of row ids), which are stitched together by day and
  then by account;
* dormancy and digital flags come from (account, month) (see
  :mod:`acctsentry.operators.snapshots`).

All 32 features together read the transactions four times: for core and
channels, for days with switches and flags, for counterparties and for amounts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from acctsentry import schema as S
from acctsentry.functions.numeric import cents, cents_mean, ratio_half_even, rint_round, safe_div
from acctsentry.operators.snapshots import account_flag_weights, account_flags_by_month, extract_month

# Night hours and channels treated as high risk by default.
NIGHT_HOURS = (0, 1, 2, 3, 4, 5)
RISKY_CHANNELS = ("15", "17", "18")
# Rule weights: shared IP, shared device, reactivated dormant account, digital use.
RISK_WEIGHTS = (0.3, 0.3, 0.2, 0.2)
DIGITAL_RATIO_CUT = 0.8
# Rows of one account and day are ordered in blocks of this many row ids.
SEGMENT_ROW_IDS = 1 << 16
# An account's amounts are compared with its mean in this many parts, a power
# of two.
AMOUNT_PARTS = 16

ACCT = S.ACCT


def _hours(night_hours: Iterable[int]) -> list[int]:
    return [int(h) for h in night_hours]


def account_core(rows: DataFrame, night_hours: Iterable[int] = NIGHT_HOURS) -> DataFrame:
    """Counts, cent sums and extremes per account in one partial aggregation."""
    amt = F.col("tx_amt")
    bal = F.col("pb_bal")
    ip = F.col("same_number_ip")
    uuid = F.col("same_number_uuid")
    return rows.groupBy(ACCT).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(cents(amt)).alias("amt_cents"),
        F.count(amt).alias("amt_n"),
        F.stddev_samp(amt).alias("amt_std"),
        F.max(amt).alias("amt_max"),
        F.min(amt).alias("amt_min"),
        F.sum(cents(bal)).alias("bal_cents"),
        F.count(bal).alias("bal_n"),
        F.min(bal).alias("bal_min"),
        F.count_if(F.col("tx_time").isin(_hours(night_hours))).alias("night_n"),
        F.sum(ip).alias("ip_sum"),
        F.max(ip).alias("ip_max"),
        F.max((ip == 1).cast("int")).alias("ip_any"),
        F.sum(uuid).alias("uuid_sum"),
        F.max(uuid).alias("uuid_max"),
        F.max((uuid == 1).cast("int")).alias("uuid_any"),
    )


def _amount_columns() -> list[Column]:
    return [
        cents_mean(F.col("amt_cents"), F.col("amt_n")).alias("avg_tx_amount"),
        rint_round(F.col("amt_std"), 2).alias("std_tx_amount"),
        rint_round(F.col("amt_max"), 2).alias("max_tx_amount"),
        rint_round(F.col("amt_min"), 2).alias("min_tx_amount"),
        (F.coalesce(F.col("amt_cents"), F.lit(0)).cast("double") / F.lit(100.0)).alias("total_tx_amount"),
        cents_mean(F.col("bal_cents"), F.col("bal_n")).alias("avg_balance"),
        rint_round(F.col("bal_min"), 2).alias("min_balance"),
    ]


def amount_stats(rows: DataFrame) -> DataFrame:
    """Mean, sample std, max, min and sum of amounts; mean and minimum
    balance; all rounded half to even to cents.  Sums are exact."""
    return account_core(rows).select(ACCT, *_amount_columns())


def _balance_usage(total: Column, avg_balance: Column) -> Column:
    return rint_round(safe_div(total, avg_balance + F.lit(1.0)), 4)


def balance_usage(rows: DataFrame) -> DataFrame:
    """Total amount moved over the average balance plus one, from the
    rounded inputs, rounded to four decimals; null where the divisor is 0."""
    amounts = amount_stats(rows)
    return amounts.select(
        ACCT,
        "total_tx_amount",
        "avg_balance",
        _balance_usage(F.col("total_tx_amount"), F.col("avg_balance")).alias("balance_usage_ratio"),
    )


def night_activity(rows: DataFrame, night_hours: Iterable[int] = NIGHT_HOURS) -> DataFrame:
    """Share and count of transactions in the night hours; a null hour is
    not a night hour but counts in the denominator."""
    core = account_core(rows, night_hours)
    return core.select(
        ACCT,
        safe_div(F.col("night_n"), F.col("n_rows")).alias("high_risk_hour_ratio"),
        F.col("night_n").alias("high_risk_hour_count"),
    )


def device_reuse(rows: DataFrame) -> DataFrame:
    """Sum and maximum of the shared-IP and shared-device flags."""
    core = account_core(rows)
    return core.select(
        ACCT,
        F.coalesce(F.col("ip_sum"), F.lit(0)).cast("long").alias("total_ip_reuse"),
        F.col("ip_max").cast("int").alias("max_ip_reuse"),
        F.coalesce(F.col("uuid_sum"), F.lit(0)).cast("long").alias("total_uuid_reuse"),
        F.col("uuid_max").cast("int").alias("max_uuid_reuse"),
    )


# ---------------------------------------------------------------- day grain


def _day_columns() -> list[Column]:
    """Gap and daily features from an account's counts and sums over days."""
    n = F.col("n")
    gaps = n - F.lit(1)
    s1 = F.col("dd_sum") * F.lit(24)
    s2 = F.col("dd_sq") * F.lit(576)
    # Exact for any number of rows: a product of longs could overflow.
    numerator = gaps.cast("decimal(13,0)") * s2.cast("decimal(24,0)") - s1.cast("decimal(18,0)") * s1.cast("decimal(18,0)")
    var = F.when(n >= 3, numerator.cast("double") / (gaps.cast("double") * (n - F.lit(2)).cast("double")))
    min_gap = F.when(n < 2, F.lit(None)).when(F.col("c_max") >= 2, F.lit(0.0)).otherwise(
        (F.col("dd_min") * F.lit(24)).cast("double")
    )
    return [
        F.when(n >= 2, ratio_half_even(s1, gaps, 2)).alias("avg_tx_interval_hours"),
        rint_round(F.sqrt(var), 2).alias("std_tx_interval_hours"),
        rint_round(min_gap, 2).alias("min_tx_interval_hours"),
        ratio_half_even(n, F.col("n_days"), 2).alias("avg_daily_tx_count"),
        rint_round(F.col("c_std"), 2).alias("std_daily_tx_count"),
    ]


def day_profile(rows: DataFrame) -> DataFrame:
    """Daily counts and consecutive-transaction gaps per account.

    With rows ordered by day, the gaps between consecutive transactions are
    zero within a day and, between consecutive active days, 24 hours times
    the day difference.  Their count, sum, sum of squares and minimum follow
    exactly from one row per (account, day), so the order window runs over
    active days only.
    """
    days = rows.groupBy(ACCT, "tx_date").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(ACCT).orderBy("tx_date")
    days = days.withColumn("dd", F.col("tx_date") - F.lag("tx_date").over(w))
    agg = days.groupBy(ACCT).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.sum("c").alias("n"),
        F.max("c").alias("c_max"),
        F.stddev_samp("c").alias("c_std"),
        F.coalesce(F.sum("dd"), F.lit(0)).alias("dd_sum"),
        F.coalesce(F.sum(F.col("dd") * F.col("dd")), F.lit(0)).alias("dd_sq"),
        F.min("dd").alias("dd_min"),
    )
    return agg.select(ACCT, *_day_columns())


def tx_intervals(rows: DataFrame) -> DataFrame:
    """Mean, sample std and minimum of the hours between consecutive
    transactions (ordered by day), rounded to two decimals."""
    return day_profile(rows).select(ACCT, "avg_tx_interval_hours", "std_tx_interval_hours", "min_tx_interval_hours")


def daily_frequency(rows: DataFrame) -> DataFrame:
    """Mean and sample std of transactions per active day, two decimals."""
    return day_profile(rows).select(ACCT, "avg_daily_tx_count", "std_daily_tx_count")


# ------------------------------------------------------------ channel grain


def channel_profile(rows: DataFrame, risky_channels: Iterable[str] = RISKY_CHANNELS) -> DataFrame:
    """Risky-channel share, number of channels and the main channel.

    The main channel is the non-null code with most rows; ties go to the
    lowest code.  Risky channels are compared as decimal text.
    """
    codes = [str(c) for c in risky_channels]
    ch = rows.groupBy(ACCT, "channel_code").agg(F.count(F.lit(1)).alias("c"))
    ranked = F.when(
        F.col("channel_code").isNotNull(), F.struct(F.col("c").alias("c"), (-F.col("channel_code")).alias("neg"))
    )
    agg = ch.groupBy(ACCT).agg(
        F.sum("c").alias("n"),
        F.sum(F.when(F.col("channel_code").cast("string").isin(codes), F.col("c")).otherwise(F.lit(0))).alias(
            "risky"
        ),
        F.count("channel_code").alias("diversity"),
        F.max(ranked).alias("top"),
    )
    return agg.select(
        ACCT,
        safe_div(F.col("risky"), F.col("n")).alias("high_risk_channel_ratio"),
        F.col("risky").cast("long").alias("high_risk_channel_count"),
        F.col("diversity").cast("long").alias("channel_diversity"),
        (-F.col("top.neg")).cast("int").alias("main_channel"),
    )


def risky_channel_usage(rows: DataFrame, risky_channels: Iterable[str] = RISKY_CHANNELS) -> DataFrame:
    """Share and count of rows on the risky channels; a null channel is not
    risky but counts in the denominator."""
    return channel_profile(rows, risky_channels).select(ACCT, "high_risk_channel_ratio", "high_risk_channel_count")


def channel_diversity(rows: DataFrame) -> DataFrame:
    """Number of distinct non-null channels per account."""
    return channel_profile(rows).select(ACCT, "channel_diversity")


def main_channel(rows: DataFrame) -> DataFrame:
    """Most used non-null channel per account, lowest code on ties."""
    return channel_profile(rows).select(ACCT, "main_channel")


def _with_boundaries(parts: DataFrame, within: list[str], order: str) -> DataFrame:
    """Counts a switch of channel between consecutive parts of the row order in
    the later part's ``switches``."""
    w = Window.partitionBy(*within).orderBy(order)
    changed = F.coalesce(F.lag("last_channel").over(w) != F.col("first_channel"), F.lit(True)).cast("long")
    return parts.withColumn("switches", F.col("switches") + F.when(F.row_number().over(w) == 1, F.lit(0)).otherwise(changed))


def _stitch(parts: DataFrame, within: list[str], order: str) -> DataFrame:
    """Joins consecutive parts of the row order, each with its number of rows
    ``n``, the ``switches`` inside it, and its first and last channel."""
    return _with_boundaries(parts, within, order).groupBy(*within).agg(
        F.sum("n").alias("n"),
        F.sum("switches").alias("switches"),
        F.min_by("first_channel", order).alias("first_channel"),
        F.max_by("last_channel", order).alias("last_channel"),
    )


def active_days(rows: DataFrame, segment_row_ids: int = SEGMENT_ROW_IDS) -> DataFrame:
    """One row per account and active day: its rows, the channel switches
    within the day, and its first and last channel.

    A day's rows are ordered by row id and cut into segments with a bounded
    number of rows, which are stitched together.
    """
    segment = F.floor(F.col(S.ROW_ID) / F.lit(segment_row_ids)).cast("long")
    within, channel = [ACCT, "tx_date", "segment"], F.col("channel_code")
    w = Window.partitionBy(*within).orderBy(S.ROW_ID)
    # Single rows are sorted with nothing but what their order and channel need.
    ordered = rows.select(ACCT, "tx_date", segment.alias("segment"), S.ROW_ID, "channel_code").withColumn(
        "changed", (F.row_number().over(w) > 1) & F.coalesce(F.lag(channel).over(w) != channel, F.lit(True))
    )
    parts = ordered.groupBy(*within).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("changed").alias("switches"),
        F.min_by(channel, S.ROW_ID).alias("first_channel"),
        F.max_by(channel, S.ROW_ID).alias("last_channel"),
    )
    return _stitch(parts, [ACCT, "tx_date"], "segment")


def channel_switch_ratio(rows: DataFrame, segment_row_ids: int = SEGMENT_ROW_IDS) -> DataFrame:
    """Share of rows whose channel differs from the previous row's.

    Rows are ordered by (tx_date, row_id).  The first row, a changed channel
    and any pair with a null count as switches.  Rows are stitched together by
    day and days by account, so no window holds more than a segment's rows, a
    day's segments or an account's active days.
    """
    accounts = _stitch(active_days(rows, segment_row_ids), [ACCT], "tx_date")
    return accounts.select(ACCT, safe_div(F.col("switches") + 1, F.col("n")).alias("channel_change_ratio"))


# ------------------------------------------------------- counterparty grain


def counterparty_profile(rows: DataFrame) -> DataFrame:
    """Distinct counterparties, rows naming one, and the top share.

    Only accounts that name a counterparty have a row here; callers that
    need every account left-join this onto the account list.
    """
    cp = (
        rows.where(F.col("own_trans_acct").isNotNull())
        .groupBy(ACCT, "own_trans_acct")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    return cp.groupBy(ACCT).agg(
        F.count(F.lit(1)).alias("unique_counterparties"),
        F.sum("c").alias("total_transactions"),
        F.max("c").alias("top_c"),
    )


def _accounts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(ACCT).agg(F.count(F.lit(1)).alias("n_rows"))


def counterparty_counts(rows: DataFrame) -> DataFrame:
    """Distinct counterparties and rows that name one (0 when none)."""
    prof = counterparty_profile(rows)
    return (
        _accounts(rows)
        .join(prof, ACCT, "left")
        .select(
            ACCT,
            F.coalesce("unique_counterparties", F.lit(0)).cast("long").alias("unique_counterparties"),
            F.coalesce("total_transactions", F.lit(0)).cast("long").alias("total_transactions"),
        )
    )


def top_counterparty_share(rows: DataFrame) -> DataFrame:
    """Rows with the most frequent counterparty over rows naming one."""
    prof = counterparty_profile(rows)
    return (
        _accounts(rows)
        .join(prof, ACCT, "left")
        .select(ACCT, safe_div(F.col("top_c"), F.col("total_transactions")).alias("top_counterparty_ratio"))
    )


def counterparty_diversity(rows: DataFrame) -> DataFrame:
    """Distinct counterparties over rows naming one, four decimals."""
    counts = counterparty_counts(rows)
    return counts.select(
        ACCT,
        "unique_counterparties",
        "total_transactions",
        rint_round(safe_div(F.col("unique_counterparties"), F.col("total_transactions")), 4).alias(
            "counterparty_diversity_ratio"
        ),
    )


def approx_counterparty_counts(rows: DataFrame, log_size: int = 12) -> DataFrame:
    """Approximate distinct counterparties per account (HyperLogLog sketches).

    One partial aggregation without the (account, counterparty) shuffle;
    ``total_transactions`` stays exact.  A sketch grows with the counterparties
    it has seen, up to ``2 ** log_size`` cells, so most accounts need few bytes.
    """
    cp = F.col("own_trans_acct")
    agg = rows.groupBy(ACCT).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(cp, log_size)).alias("approx_unique_counterparties"),
        F.count(cp).alias("total_transactions"),
    )
    return agg.select(
        ACCT,
        F.col("approx_unique_counterparties").cast("long").alias("approx_unique_counterparties"),
        F.col("total_transactions").cast("long").alias("total_transactions"),
    )


# ------------------------------------------------------------ amount grain


def _large_counts(rows: DataFrame) -> DataFrame:
    """``large_n``: an account's rows with an amount above twice its rounded
    mean.  Mean and comparison share one aggregate by amount; the comparison
    is dealt in ``AMOUNT_PARTS`` parts per account, so that a busy account's
    amounts spread over several tasks."""
    amounts = (
        rows.where(F.col("tx_amt").isNotNull()).groupBy(ACCT, "tx_amt").agg(F.count(F.lit(1)).alias("c"))
    )
    means = amounts.groupBy(ACCT).agg(cents_mean(F.sum(cents(F.col("tx_amt")) * F.col("c")), F.sum("c")).alias("m"))
    means = means.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(AMOUNT_PARTS - 1))))
    dealt = amounts.withColumn("part", F.hash("tx_amt").bitwiseAND(F.lit(AMOUNT_PARTS - 1)))
    return dealt.join(means, [ACCT, "part"]).groupBy(ACCT).agg(
        F.sum(F.when(F.col("tx_amt") > F.col("m") * F.lit(2.0), F.col("c")).otherwise(F.lit(0))).alias("large_n")
    )


def large_tx_ratio(rows: DataFrame) -> DataFrame:
    """Share of rows with an amount above twice the account's mean rounded
    to cents; null amounts count in the denominator only; 0 without a mean."""
    return _accounts(rows).join(_large_counts(rows), ACCT, "left").select(
        ACCT, F.coalesce(safe_div(F.col("large_n"), F.col("n_rows")), F.lit(0.0)).alias("large_tx_ratio")
    )


def amount_zscore(rows: DataFrame) -> DataFrame:
    """Per transaction, (amount - mean) / std within its account.

    The std is the sample one over non-null amounts; a zero std divides by
    one; fewer than two amounts gives null.  The account statistics are one
    row per account, joined back onto the rows.
    """
    stats = rows.groupBy(ACCT).agg(
        F.sum(cents(F.col("tx_amt"))).alias("s"),
        F.count("tx_amt").alias("k"),
        F.stddev_samp("tx_amt").alias("sd"),
    )
    stats = stats.select(ACCT, (F.col("s").cast("double") / F.col("k") / F.lit(100.0)).alias("m"), "sd")
    sd = F.when(F.col("sd") == 0, F.lit(1.0)).otherwise(F.col("sd"))
    return rows.select(S.ROW_ID, ACCT, "tx_amt").join(stats, ACCT, "left").select(
        S.ROW_ID, ACCT, "tx_amt", ((F.col("tx_amt") - F.col("m")) / sd).alias("amount_zscore")
    )


# ------------------------------------------------------------ flags grain


def markers_from_weights(weights: DataFrame) -> DataFrame:
    """Reactivated-dormancy flag and digital share from weighted flag rows."""
    digital_n = F.when(F.col("is_digital").isNotNull(), F.col("n")).otherwise(F.lit(0))
    agg = weights.groupBy(ACCT).agg(
        F.max("cancel_no_contact").alias("has_cancel_no_contact"),
        F.sum(F.col("is_digital").cast("long") * F.col("n")).alias("dig_sum"),
        F.sum(digital_n).alias("dig_n"),
    )
    return agg.select(
        ACCT,
        F.col("has_cancel_no_contact").cast("int").alias("has_cancel_no_contact"),
        safe_div(F.col("dig_sum"), F.col("dig_n")).alias("digital_service_ratio"),
    )


def account_markers(txn: DataFrame, acct_list: DataFrame) -> DataFrame:
    """Max of the reactivated-dormancy flag and mean of the digital flag
    over an account's rows, each row taking its month's snapshot."""
    return markers_from_weights(account_flag_weights(txn, acct_list))


def rule_risk_score(
    ip_any: Column,
    uuid_any: Column,
    has_cancel: Column,
    digital_ratio: Column,
    weights: tuple[float, float, float, float] = RISK_WEIGHTS,
    digital_cut: float = DIGITAL_RATIO_CUT,
) -> Column:
    """Weighted rule score; null when the dormancy flag is null."""
    w_ip, w_uuid, w_cancel, w_digital = weights
    digital = F.when(digital_ratio > F.lit(digital_cut), F.lit(1.0)).otherwise(F.lit(0.0))
    return (
        F.lit(w_ip) * F.coalesce(ip_any, F.lit(0)).cast("double")
        + F.lit(w_uuid) * F.coalesce(uuid_any, F.lit(0)).cast("double")
        + F.lit(w_cancel) * has_cancel.cast("double")
        + F.lit(w_digital) * digital
    )


def risk_score(txn: DataFrame, acct_list: DataFrame) -> DataFrame:
    """Rule score from shared devices, reactivated dormancy and digital use."""
    core = account_core(txn).select(ACCT, "ip_any", "uuid_any")
    markers = account_markers(txn, acct_list)
    return core.join(markers, ACCT, "left").select(
        ACCT,
        "has_cancel_no_contact",
        "digital_service_ratio",
        rule_risk_score(
            F.col("ip_any"), F.col("uuid_any"), F.col("has_cancel_no_contact"), F.col("digital_service_ratio")
        ).alias("risk_score"),
    )


# ---------------------------------------------------------------- assembly


def _channel_totals(rows: DataFrame, night_hours: Iterable[int], risky_channels: Iterable[str]) -> DataFrame:
    """Core and channel features of each account: everything is summed up by
    account and channel first."""
    amt, bal, ip, uuid = (F.col(c) for c in ("tx_amt", "pb_bal", "same_number_ip", "same_number_uuid"))
    totals = rows.groupBy(ACCT, "channel_code").agg(
        F.count(F.lit(1)).alias("c"),
        F.sum(cents(amt)).alias("amt_cents"),
        F.count(amt).alias("amt_n"),
        F.avg(amt).alias("amt_mean"),
        F.var_pop(amt).alias("amt_var"),
        F.max(amt).alias("amt_max"),
        F.min(amt).alias("amt_min"),
        F.sum(cents(bal)).alias("bal_cents"),
        F.count(bal).alias("bal_n"),
        F.min(bal).alias("bal_min"),
        F.count_if(F.col("tx_time").isin(_hours(night_hours))).alias("night_n"),
        F.sum(ip).alias("ip_sum"),
        F.max(ip).alias("ip_max"),
        F.max((ip == 1).cast("int")).alias("ip_any"),
        F.sum(uuid).alias("uuid_sum"),
        F.max(uuid).alias("uuid_max"),
        F.max((uuid == 1).cast("int")).alias("uuid_any"),
    )
    account = Window.partitionBy(ACCT)
    mean = safe_div(F.sum(F.col("amt_mean") * F.col("amt_n")).over(account), F.sum("amt_n").over(account))
    channel = F.col("channel_code")
    # Squared distances from the account's mean: within a channel's transactions, and of their mean.
    squares = F.col("amt_n") * (F.col("amt_var") + F.pow(F.col("amt_mean") - F.col("mean"), F.lit(2)))
    agg = totals.withColumn("mean", mean).groupBy(ACCT).agg(
        F.sum("c").alias("n_rows"),
        *[F.sum(c).alias(c) for c in ("amt_cents", "amt_n", "bal_cents", "bal_n", "night_n", "ip_sum", "uuid_sum")],
        *[F.max(c).alias(c) for c in ("amt_max", "ip_max", "ip_any", "uuid_max", "uuid_any")],
        *[F.min(c).alias(c) for c in ("amt_min", "bal_min")],
        F.sum(squares).alias("squares"),
        F.sum(F.when(channel.cast("string").isin([str(c) for c in risky_channels]), F.col("c")).otherwise(0)).alias("high_risk_channel_count"),
        F.count(channel).alias("channel_diversity"),
        F.max(F.when(channel.isNotNull(), F.struct("c", (-channel).alias("neg")))).alias("top"),
    )
    return agg.select(
        "*",
        F.when(F.col("amt_n") > 1, F.sqrt(F.try_divide(F.col("squares"), F.col("amt_n") - 1))).alias("amt_std"),
        safe_div(F.col("high_risk_channel_count"), F.col("n_rows")).alias("high_risk_channel_ratio"),
        (-F.col("top.neg")).alias("main_channel"),
    )


def _day_totals(days: DataFrame) -> DataFrame:
    """Day, switch and flag features of each account from its active days with
    the flags ``cancel_no_contact`` and ``is_digital``."""
    since = F.col("tx_date") - F.lag("tx_date").over(Window.partitionBy(ACCT).orderBy("tx_date"))
    gap, digital = F.col("since"), F.col("is_digital")
    agg = _with_boundaries(days, [ACCT], "tx_date").withColumn("since", since).groupBy(ACCT).agg(
        F.sum("n").alias("n"),
        F.sum("switches").alias("switches"),
        F.count(F.lit(1)).alias("n_days"),
        F.max("n").alias("c_max"),
        F.stddev_samp("n").alias("c_std"),
        F.coalesce(F.sum(gap), F.lit(0)).alias("dd_sum"),
        F.coalesce(F.sum(gap * gap), F.lit(0)).alias("dd_sq"),
        F.min(gap).alias("dd_min"),
        F.max("cancel_no_contact").alias("has_cancel_no_contact"),
        F.sum(digital.cast("long") * F.col("n")).alias("dig_sum"),
        F.sum(F.when(digital.isNotNull(), F.col("n"))).alias("dig_n"),
    )
    return agg.select(
        ACCT,
        *_day_columns(),
        safe_div(F.col("switches") + 1, F.col("n")).alias("channel_change_ratio"),
        "has_cancel_no_contact",
        safe_div(F.col("dig_sum"), F.col("dig_n")).alias("digital_service_ratio"),
    )


def _assemble(rows: DataFrame, by_day: DataFrame, night_hours, risky_channels) -> DataFrame:
    joined = (
        _channel_totals(rows, night_hours, risky_channels)
        .join(by_day, ACCT, "left")
        .join(counterparty_profile(rows), ACCT, "left")
        .join(_large_counts(rows), ACCT, "left")
    )
    total = (F.coalesce(F.col("amt_cents"), F.lit(0)).cast("double") / F.lit(100.0))
    avg_bal = cents_mean(F.col("bal_cents"), F.col("bal_n"))
    values = {
        "avg_tx_amount": cents_mean(F.col("amt_cents"), F.col("amt_n")),
        "std_tx_amount": rint_round(F.col("amt_std"), 2),
        "max_tx_amount": rint_round(F.col("amt_max"), 2),
        "min_tx_amount": rint_round(F.col("amt_min"), 2),
        "total_tx_amount": total,
        "avg_balance": avg_bal,
        "min_balance": rint_round(F.col("bal_min"), 2),
        "large_tx_ratio": F.coalesce(safe_div(F.col("large_n"), F.col("n_rows")), F.lit(0.0)),
        "balance_usage_ratio": _balance_usage(total, avg_bal),
        "high_risk_hour_ratio": safe_div(F.col("night_n"), F.col("n_rows")),
        "high_risk_hour_count": F.col("night_n"),
        "avg_tx_interval_hours": F.col("avg_tx_interval_hours"),
        "std_tx_interval_hours": F.col("std_tx_interval_hours"),
        "min_tx_interval_hours": F.col("min_tx_interval_hours"),
        "avg_daily_tx_count": F.col("avg_daily_tx_count"),
        "std_daily_tx_count": F.col("std_daily_tx_count"),
        "high_risk_channel_ratio": F.col("high_risk_channel_ratio"),
        "high_risk_channel_count": F.col("high_risk_channel_count"),
        "channel_diversity": F.col("channel_diversity"),
        "main_channel": F.col("main_channel"),
        "channel_change_ratio": F.col("channel_change_ratio"),
        "unique_counterparties": F.col("unique_counterparties"),
        "total_transactions": F.col("total_transactions"),
        "top_counterparty_ratio": safe_div(F.col("top_c"), F.col("total_transactions")),
        "counterparty_diversity_ratio": rint_round(
            safe_div(F.col("unique_counterparties"), F.col("total_transactions")), 4
        ),
        "total_ip_reuse": F.coalesce(F.col("ip_sum"), F.lit(0)),
        "max_ip_reuse": F.col("ip_max"),
        "total_uuid_reuse": F.coalesce(F.col("uuid_sum"), F.lit(0)),
        "max_uuid_reuse": F.col("uuid_max"),
        "has_cancel_no_contact": F.col("has_cancel_no_contact"),
        "digital_service_ratio": F.col("digital_service_ratio"),
        "risk_score": rule_risk_score(
            F.col("ip_any"), F.col("uuid_any"), F.col("has_cancel_no_contact"), F.col("digital_service_ratio")
        ),
    }
    out = [F.col(ACCT)]
    for name, dtype in S.FEATURE_TYPES:
        zero = F.lit(0).cast(dtype)
        out.append(F.coalesce(values[name].cast(dtype), zero).alias(name))
    return joined.select(*out)


def account_features(
    txn: DataFrame,
    acct_list: DataFrame,
    night_hours: Iterable[int] = NIGHT_HOURS,
    risky_channels: Iterable[str] = RISKY_CHANNELS,
    segment_row_ids: int = SEGMENT_ROW_IDS,
) -> DataFrame:
    """The 32 features of every account in ``txn``, gaps filled with zero.

    Each transaction takes the dormancy and digital flags of its month's
    account snapshot.
    """
    flags = F.try_element_at("flags", extract_month())
    days = active_days(txn, segment_row_ids).join(account_flags_by_month(acct_list), ACCT, "left")
    days = days.withColumns({c: flags[c] for c in ("cancel_no_contact", "is_digital")}).drop("flags")
    return _assemble(txn, _day_totals(days), night_hours, risky_channels)


def account_features_prepared(
    prepared: DataFrame,
    night_hours: Iterable[int] = NIGHT_HOURS,
    risky_channels: Iterable[str] = RISKY_CHANNELS,
    segment_row_ids: int = SEGMENT_ROW_IDS,
) -> DataFrame:
    """The 32 features from a prepared table whose rows carry their flags."""
    none = F.lit(None).cast("int")
    days = active_days(prepared, segment_row_ids).withColumns({"cancel_no_contact": none, "is_digital": none})
    weights = prepared.groupBy(ACCT, "cancel_no_contact", "is_digital").agg(F.count(F.lit(1)).alias("n"))
    by_day = _day_totals(days).drop("has_cancel_no_contact", "digital_service_ratio").join(markers_from_weights(weights), ACCT)
    return _assemble(prepared, by_day, night_hours, risky_channels)


def expand_features(txn: DataFrame, features: DataFrame) -> DataFrame:
    """Each transaction's row_id and account with its account's features."""
    return txn.select(S.ROW_ID, ACCT).join(features, ACCT, "left").select(S.ROW_ID, ACCT, *S.FEATURES)


def normalize_time(txn: DataFrame) -> DataFrame:
    """Calendar date of the day number and the integer hour."""
    return txn.select(
        S.ROW_ID,
        ACCT,
        F.date_from_unix_date(F.col("tx_date")).alias("tx_day"),
        F.col("tx_time").cast("int").alias("hour"),
    )
