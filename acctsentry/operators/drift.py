"""Feature drift between two months of account features.

For each feature the earlier month's accounts set the bin edges (its
approximate deciles, one aggregation pass for all features); both months
are counted per (feature, bin) after unpivoting the feature columns, which
a partial aggregation reduces to at most a few hundred rows before the
shuffle.  The population stability index of a feature is
``sum((a - e) * ln(a / e))`` over its bins, with ``e`` and ``a`` the
earlier and later shares of accounts (a share of 0 counts as
``EMPTY_SHARE``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctsentry import schema as S

BINS = 10
QUANTILE_ACCURACY = 10_000
EMPTY_SHARE = 1e-4
# Conventional reading of the index: below 0.1 stable, below 0.25 moderate
# shift, otherwise a major shift.
STABLE_BELOW = 0.1
MODERATE_BELOW = 0.25


def bin_edges(base: DataFrame, features: Sequence[str] = S.FEATURES, bins: int = BINS) -> dict[str, list[float]]:
    """Distinct inner decile edges of each feature in ``base``."""
    probs = [i / bins for i in range(1, bins)]
    row = base.agg(
        *[F.percentile_approx(F.col(f).cast("double"), probs, QUANTILE_ACCURACY).alias(f) for f in features]
    ).collect()[0]
    return {f: sorted({float(v) for v in (row[f] or []) if v is not None}) for f in features}


def _bin_of(feature: str, edges: list[float]):
    """Bin index of a feature value: how many edges lie below it."""
    value = F.col(feature).cast("double")
    below = F.filter(F.array(*[F.lit(e) for e in edges]).cast("array<double>"), lambda e: e < value)
    return F.size(below)


def _binned(features_df: DataFrame, edges: dict[str, list[float]], month: str) -> DataFrame:
    """(month, feature, bin, accounts): value in bin i when exactly i edges
    lie below it."""
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), _bin_of(f, e).alias("bin")) for f, e in edges.items()])
    return (
        features_df.select(F.explode(cells).alias("c"))
        .groupBy("c.feature", "c.bin")
        .agg(F.count(F.lit(1)).alias("accounts"))
        .withColumn("month", F.lit(month))
    )


def feature_drift(earlier: DataFrame, later: DataFrame, features: Sequence[str] = S.FEATURES) -> DataFrame:
    """One row per feature: population stability index between the two
    account feature tables and its reading, with both account counts."""
    edges = bin_edges(earlier, features)
    counts = _binned(earlier, edges, "earlier").unionByName(_binned(later, edges, "later"))
    totals = counts.groupBy("feature", "month").agg(F.sum("accounts").alias("total"))
    shares = counts.join(totals, ["feature", "month"]).withColumn("share", F.col("accounts") / F.col("total"))
    e = shares.where(F.col("month") == "earlier").select("feature", "bin", F.col("share").alias("e"))
    a = shares.where(F.col("month") == "later").select("feature", "bin", F.col("share").alias("a"))
    both = e.join(a, ["feature", "bin"], "full_outer").select(
        "feature",
        F.greatest(F.coalesce("e", F.lit(0.0)), F.lit(EMPTY_SHARE)).alias("e"),
        F.greatest(F.coalesce("a", F.lit(0.0)), F.lit(EMPTY_SHARE)).alias("a"),
    )
    psi = both.groupBy("feature").agg(F.sum((F.col("a") - F.col("e")) * F.log(F.col("a") / F.col("e"))).alias("psi"))
    n = totals.groupBy("feature").pivot("month", ["earlier", "later"]).agg(F.first("total"))
    reading = (
        F.when(F.col("psi") < STABLE_BELOW, F.lit("stable"))
        .when(F.col("psi") < MODERATE_BELOW, F.lit("moderate"))
        .otherwise(F.lit("major"))
    )
    return psi.join(n, "feature", "left").select(
        "feature",
        "psi",
        reading.alias("drift"),
        F.coalesce(F.col("earlier"), F.lit(0)).cast("long").alias("earlier_accounts"),
        F.coalesce(F.col("later"), F.lit(0)).cast("long").alias("later_accounts"),
    )
