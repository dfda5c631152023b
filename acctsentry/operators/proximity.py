"""How close accounts are to reported ones in the network of transfers.

Closeness starts at the reported accounts and flows along transfers: in every
round an account passes half of what it holds to the accounts that it deals
with, in proportion to the number of transfers, and the other half starts
anew.  Rounds are joins of the links with one row per account, and stop when
what is still to flow is too little to matter for any account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctsentry import schema as S

ACCT = S.ACCT
# The share that flows on in each round, and the error allowed to any account.
FLOWS_ON = 0.5
TOLERANCE = 5e-4


def transfer_links(txn: DataFrame) -> DataFrame:
    """``acct_nbr, other, weight``: accounts that transferred to each other and
    how often, each pair in both directions."""
    rows = txn.where(F.col("own_trans_acct") != F.col(ACCT))
    pairs = rows.groupBy(F.least(ACCT, "own_trans_acct").alias("a"), F.greatest(ACCT, "own_trans_acct").alias("b")).agg(
        F.count(F.lit(1)).alias("weight")
    )
    ends = F.array(F.struct(F.col("a").alias("x"), F.col("b").alias("y")), F.struct(F.col("b").alias("x"), F.col("a").alias("y")))
    return pairs.select(F.explode(ends).alias("ends"), "weight").select(F.col("ends.x").alias(ACCT), F.col("ends.y").alias("other"), "weight")


def watchlist_proximity(txn: DataFrame, alert_list: DataFrame) -> DataFrame:
    """One row per account in the network: its ``transfers``, whether it is
    ``on_watchlist``, its ``proximity`` (all sum to 1, or are 0 without a
    reported account in the network) and ``lift``, proximity over what the
    account's share of all transfers would give it.

    A round's remainder is at most ``FLOWS_ON`` to the power of the rounds
    times the greatest lift that a reported account can start with, times the
    account's share of transfers; rounds go on until that is below
    ``TOLERANCE`` of every account's proximity and no further account is reached.
    """
    links = transfer_links(txn).checkpoint()
    listed = alert_list.select(ACCT).distinct().withColumn("on_watchlist", F.lit(True))
    nodes = links.groupBy(ACCT).agg(F.sum("weight").alias("transfers")).join(listed, ACCT, "left")
    nodes = nodes.withColumn("on_watchlist", F.coalesce("on_watchlist", F.lit(False))).checkpoint()
    total, n_listed, least = nodes.agg(
        F.sum("transfers"), F.count_if("on_watchlist"), F.min(F.when(F.col("on_watchlist"), F.col("transfers")))
    ).first()
    if not n_listed:
        zero = F.lit(0.0)
        return nodes.select(ACCT, "transfers", "on_watchlist", zero.alias("proximity"), zero.alias("lift"))
    shares = links.join(nodes.select(F.col(ACCT).alias("other"), "transfers"), "other")
    shares = shares.select(ACCT, "other", (F.lit(FLOWS_ON) * F.col("weight") / F.col("transfers")).alias("share")).checkpoint()
    start = nodes.withColumn("start", F.when(F.col("on_watchlist"), F.lit((1 - FLOWS_ON) / n_listed)).otherwise(F.lit(0.0)))
    now = start.withColumn("proximity", F.col("start"))
    reached, remainder = 0, total / least / n_listed
    while True:
        held = now.where("proximity > 0").select(F.col(ACCT).alias("other"), F.col("proximity").alias("held"))
        flow = shares.join(held, "other").groupBy(ACCT).agg(F.sum(F.col("held") * F.col("share")).alias("flow"))
        now = start.join(flow, ACCT, "left").withColumn("proximity", F.col("start") + F.coalesce("flow", F.lit(0.0))).drop("flow").checkpoint()
        remainder *= FLOWS_ON
        lift = F.col("proximity") * F.lit(float(total)) / F.col("transfers")
        before = reached
        reached, lowest = now.where("proximity > 0").agg(F.count(F.lit(1)), F.min(lift)).first()
        if reached == before and remainder <= TOLERANCE * lowest:
            return now.select(ACCT, "transfers", "on_watchlist", "proximity", lift.alias("lift"))
