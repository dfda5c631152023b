"""Investigation reports against brute-force DuckDB statements, and closeness
to reported accounts against the exact solution."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from acctsentry.operators import activity_sql as AS
from acctsentry.operators import proximity
from acctsentry.plans import investigation_reports as IR
from tests.compare import assert_same

CASES = [
    (IR.new_counterparty_activity, AS.NEW_COUNTERPARTY_ACTIVITY_SQL),
    (IR.dormant_reactivation_watch, AS.DORMANT_REACTIVATION_WATCH_SQL),
    (IR.inflow_against_income_peers, AS.INFLOW_AGAINST_INCOME_PEERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, table_dir, job, sql):
    assert_same(job(spark, table_dir), sql, table_dir, ["acct_nbr"])


def test_case_files_match_sql(spark, table_dir):
    files = IR.reported_account_case_files(spark, table_dir)
    shown = F.transform("top_recipients", lambda r: F.concat(r["acct_nbr"], F.lit("="), F.round(r["amount"] * 100).cast("long")))
    flat = files.withColumns({"top_recipients": F.array_join(shown, ";"), "other_accounts": F.array_join("other_accounts", ";")})
    assert_same(flat, AS.REPORTED_ACCOUNT_CASE_FILES_SQL, table_dir, ["acct_nbr"])


def exact_proximity(pairs: list[tuple[str, str]], listed: set[str]) -> dict[str, float]:
    names = sorted({x for p in pairs for x in p})
    at = {name: i for i, name in enumerate(names)}
    weight = np.zeros((len(names), len(names)))
    for a, b in pairs:
        weight[at[a], at[b]] += 1
        weight[at[b], at[a]] += 1
    start = np.array([name in listed for name in names], float)
    if not start.any():
        return dict.fromkeys(names, 0.0)
    found = np.linalg.solve(np.eye(len(names)) - 0.5 * weight / weight.sum(0), 0.5 * start / start.sum())
    return dict(zip(names, found))


def test_proximity_equals_the_exact_solution(spark, root):
    txn = spark.read.parquet(f"{root}/sf0.001/txn_detail.parquet")
    listed = {r[0] for r in spark.read.parquet(f"{root}/sf0.001/alert_list.parquet").select("acct_nbr").collect()}
    pairs = [tuple(r) for r in txn.where("own_trans_acct <> acct_nbr").select("acct_nbr", "own_trans_acct").collect()]
    want = exact_proximity(pairs, listed)
    found = IR.watchlist_proximity(spark, f"{root}/sf0.001").collect()
    total = 2 * len(pairs)
    assert {r.acct_nbr for r in found} == set(want)
    for r in found:
        assert r.proximity == pytest.approx(want[r.acct_nbr], rel=1e-3, abs=0) and r.on_watchlist == (r.acct_nbr in listed)
        assert r.lift == pytest.approx(want[r.acct_nbr] * total / r.transfers, rel=1e-3, abs=0)
    assert sum(r.proximity for r in found) == pytest.approx(1, rel=1e-3)


def test_proximity_in_a_long_chain_and_an_island(spark):
    """Made-up transfers: far accounts get little, unconnected ones nothing."""
    pairs = [(f"A{i:02}", f"A{i + 1:02}") for i in range(12)] + [("A00", "B")] * 40 + [("C", "D"), ("C", "C"), ("C", None)]
    txn = spark.createDataFrame(pairs, "acct_nbr string, own_trans_acct string")
    alerts = spark.createDataFrame([("A00",), ("A00",), ("Z",)], "acct_nbr string")
    want = exact_proximity([p for p in pairs if p[1] and p[0] != p[1]], {"A00"})
    found = {r.acct_nbr: r.proximity for r in proximity.watchlist_proximity(txn, alerts).collect()}
    assert found == pytest.approx(want, rel=1e-3, abs=0)
    nobody = proximity.watchlist_proximity(txn, alerts.where("acct_nbr = 'Z'")).collect()
    assert len(nobody) == len(want) and all(r.proximity == r.lift == 0 for r in nobody)
