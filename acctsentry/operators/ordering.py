"""Global order statistics without a single-partition window.

A global ``row_number()`` or running sum sorts every row in one task.  The
helpers here cut the order into ranges instead: boundaries come from a small
sample (at most ``SAMPLE_PER_BUCKET`` keys per range reach the driver), each
row gets the number of its range from a pure expression of its key, ranges
are ranked and summed in parallel, and the totals of earlier ranges (one row
per range) are added as offsets.  The bucket of a row depends only on its
key and the literal boundaries, so recomputing a lost partition gives the
same positions.

Order columns must be non-null; a descending column must be numeric.  The
order must be total (end it with a unique key) for positions to be unique.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ROWS_PER_BUCKET = 1_000_000
SAMPLE_PER_BUCKET = 32
SEED = 7

Order = Sequence[tuple[str, bool]]


def _key_fields(order: Order) -> list[Column]:
    return [(F.col(c) if asc else -F.col(c)).alias(f"k{i}") for i, (c, asc) in enumerate(order)]


def _sort_cols(order: Order) -> list[Column]:
    return [F.col(c).asc() if asc else F.col(c).desc() for c, asc in order]


def _bucket_expr(df: DataFrame, order: Order, n: int, rows_per_bucket: int) -> Column:
    buckets = max(1, math.ceil(n / rows_per_bucket))
    if buckets == 1:
        return F.lit(0)
    fraction = min(1.0, SAMPLE_PER_BUCKET * buckets / max(n, 1))
    keys = df.select(F.struct(*_key_fields(order)).alias("k")).sample(False, fraction, SEED)
    sample = [r["k"] for r in keys.orderBy("k").collect()]
    if not sample:
        return F.lit(0)
    step = len(sample) / buckets
    picks = sorted({min(len(sample) - 1, int(round(i * step))) for i in range(1, buckets)})
    bounds = [sample[i] for i in picks]
    literals = [F.struct(*[F.lit(v).alias(f"k{j}") for j, v in enumerate(b)]) for b in bounds]
    key = F.struct(*_key_fields(order))
    # Two steps, first among the last boundaries of the chunks and then within
    # one chunk, so a row is compared with few of many boundaries.
    width = math.isqrt(len(literals) - 1) + 1
    chunks = [literals[i : i + width] for i in range(0, len(literals), width)]
    passed = F.size(F.filter(F.array(*[c[-1] for c in chunks]), lambda b: b < key))
    within = F.get(F.array(*[F.array(*c) for c in chunks]), passed)
    return passed * width + F.when(passed < len(chunks), F.size(F.filter(within, lambda b: b < key))).otherwise(0)


def running_totals(
    df: DataFrame,
    order: Order,
    sums: dict[str, Column],
    rows_per_bucket: int | None = None,
    n: int | None = None,
) -> DataFrame:
    """Add running sums (current row included) of ``sums`` in ``order``.

    ``n`` is the row count if already known; otherwise it is counted.  A range
    holds about ``rows_per_bucket`` rows, ``ROWS_PER_BUCKET`` by default.
    """
    rows_per_bucket = rows_per_bucket or ROWS_PER_BUCKET
    if n is None:
        n = df.count()
    bucketed = df.withColumn("_bucket", _bucket_expr(df, order, n, rows_per_bucket))
    for name, expr in sums.items():
        bucketed = bucketed.withColumn(f"_v_{name}", expr)
    totals = bucketed.groupBy("_bucket").agg(*[F.sum(f"_v_{name}").alias(f"_t_{name}") for name in sums])
    # One row per bucket (about a million rows each): a single ordered window is fine here.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_bucket", *[F.coalesce(F.sum(f"_t_{name}").over(before), F.lit(0)).alias(f"_o_{name}") for name in sums]
    )
    within = Window.partitionBy("_bucket").orderBy(*_sort_cols(order)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = bucketed.join(F.broadcast(offsets), "_bucket", "left")
    for name in sums:
        out = out.withColumn(name, F.col(f"_o_{name}") + F.sum(f"_v_{name}").over(within))
    drop = ["_bucket"] + [f"_v_{k}" for k in sums] + [f"_o_{k}" for k in sums]
    return out.drop(*drop)


def add_positions(
    df: DataFrame, order: Order, name: str = "pos", rows_per_bucket: int | None = None, n: int | None = None
) -> DataFrame:
    """Add the 1-based position of each row in ``order`` (a long)."""
    out = running_totals(df, order, {name: F.lit(1).cast("long")}, rows_per_bucket, n)
    return out.withColumn(name, F.col(name).cast("long"))


def top_rows(df: DataFrame, order: Order, k: int, name: str = "pos") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position.

    ``orderBy().limit()`` plans a distributed top-k; numbering the at most
    ``k`` survivors afterwards is a bounded single-task step.
    """
    top = df.orderBy(*_sort_cols(order)).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*_sort_cols(order))))


def interpolated_quantiles(
    df: DataFrame, value: str, tiebreak: str, qs: Sequence[float], group: str | None = None
) -> DataFrame:
    """Exact quantiles with linear interpolation at position (n - 1) * q.

    Rows are numbered in (group, value, tiebreak) order by
    :func:`add_positions`; the two order statistics around each quantile are
    picked with a filter, so no group is gathered into one task.  Returns one
    row per group with columns ``q0, q1, ...``.
    """
    gcol = group or "_g"
    base = df if group else df.withColumn("_g", F.lit(0))
    counts = base.groupBy(gcol).agg(F.count(F.lit(1)).alias("_n")).collect()
    n_total = sum(r["_n"] for r in counts)
    if n_total == 0:
        return base.groupBy(gcol).agg(*[F.lit(None).cast("double").alias(f"q{i}") for i in range(len(qs))])
    offsets: dict = {}
    acc = 0
    for r in sorted(counts, key=lambda r: (r[gcol] is not None, r[gcol])):
        offsets[r[gcol]] = (acc, r["_n"])
        acc += r["_n"]
    positioned = add_positions(base, [(gcol, True), (value, True), (tiebreak, True)], "_pos", n=n_total)
    aggs = []
    wanted = set()
    for i, q in enumerate(qs):
        lo_v, hi_v, frac_v = [], [], []
        for g, (off, n) in offsets.items():
            h = (n - 1) * q
            lo = int(math.floor(h))
            hi = min(lo + 1, n - 1)
            frac = h - lo
            wanted.update({off + lo + 1, off + hi + 1})
            lo_v.append((g, off + lo + 1))
            hi_v.append((g, off + hi + 1))
            frac_v.append((g, frac))
        lo_val = F.max(F.when(F.col("_pos").isin([p for _, p in lo_v]), F.col(value)))
        hi_val = F.max(F.when(F.col("_pos").isin([p for _, p in hi_v]), F.col(value)))
        frac_expr = F.lit(0.0)
        for g, frac in frac_v:
            frac_expr = F.when(F.col(gcol) == F.lit(g), F.lit(frac)).otherwise(frac_expr)
        aggs.append((lo_val, hi_val, frac_expr, i))
    picked = positioned.where(F.col("_pos").isin(sorted(wanted)))
    grouped = picked.groupBy(gcol).agg(
        *[lo.alias(f"_lo{i}") for lo, _, _, i in aggs], *[hi.alias(f"_hi{i}") for _, hi, _, i in aggs]
    )
    out = grouped.select(
        gcol,
        *[
            (F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * frac).alias(f"q{i}")
            for _, _, frac, i in aggs
        ],
    )
    return out if group else out.drop("_g")
