"""Feature drift against a plain-Python statement of the index."""

from __future__ import annotations

import math
import random

from acctsentry.operators import drift as DR


def _psi(e_vals, a_vals, edges):
    def shares(vals):
        counts = {}
        for v in vals:
            b = sum(1 for x in edges if x < v)
            counts[b] = counts.get(b, 0) + 1
        return {b: c / len(vals) for b, c in counts.items()}

    e, a = shares(e_vals), shares(a_vals)
    total = 0.0
    for b in set(e) | set(a):
        pe, pa = max(e.get(b, 0.0), DR.EMPTY_SHARE), max(a.get(b, 0.0), DR.EMPTY_SHARE)
        total += (pa - pe) * math.log(pa / pe)
    return total


def test_drift_matches_python(spark):
    rng = random.Random(3)
    earlier = [(f"A{i}", rng.gauss(0, 1), float(rng.randint(0, 3)), 5.0) for i in range(400)]
    later = [(f"B{i}", rng.gauss(0.7, 1.3), float(rng.randint(1, 5)), 5.0) for i in range(300)]
    schema = "acct_nbr string, x double, k double, c double"
    e_df, a_df = spark.createDataFrame(earlier, schema), spark.createDataFrame(later, schema)
    feats = ["x", "k", "c"]
    edges = DR.bin_edges(e_df, feats)
    got = {r["feature"]: r for r in DR.feature_drift(e_df, a_df, feats).collect()}
    for j, f in enumerate(feats):
        want = _psi([r[1 + j] for r in earlier], [r[1 + j] for r in later], edges[f])
        assert abs(got[f]["psi"] - want) < 1e-12
        assert got[f]["earlier_accounts"] == 400 and got[f]["later_accounts"] == 300
    assert got["c"]["psi"] == 0.0 and got["c"]["drift"] == "stable"
    assert got["x"]["drift"] in ("moderate", "major")


def test_same_population_is_stable(spark):
    rows = [(f"A{i}", float(i % 17), float(i)) for i in range(200)]
    df = spark.createDataFrame(rows, "acct_nbr string, x double, y double")
    out = DR.feature_drift(df, df.repartition(3), ["x", "y"]).collect()
    assert all(abs(r["psi"]) < 1e-15 and r["drift"] == "stable" for r in out)
