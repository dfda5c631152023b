"""Ranking and evaluation reports over the rule score against DuckDB."""

from __future__ import annotations

import pytest

from acctsentry.operators import evaluation_sql as ES
from acctsentry.operators import ordering
from acctsentry.plans import risk_reports as RR
from tests.compare import assert_same

CASES = [
    (RR.account_risk, ES.ACCOUNT_RISK_SQL, ["acct_nbr"]),
    (RR.high_risk_accounts, ES.HIGH_RISK_ACCOUNTS_SQL, ["acct_nbr"]),
    (RR.risk_listing, ES.RISK_LISTING_SQL, ["acct_nbr"]),
    (RR.predicted_accounts, ES.PREDICTED_ACCOUNTS_SQL, ["acct_nbr"]),
    (RR.flag_roster, ES.FLAG_ROSTER_SQL, ["acct_nbr", "y"]),
    (RR.watchlist_accounts, ES.WATCHLIST_ACCOUNTS_SQL, ["acct_nbr"]),
    (RR.label_from_watchlist, ES.LABEL_FROM_WATCHLIST_SQL, ["row_id"]),
    (RR.account_confusion, ES.ACCOUNT_CONFUSION_SQL, None),
    (RR.account_metrics, ES.ACCOUNT_METRICS_SQL, None),
    (RR.error_samples, ES.ERROR_SAMPLES_SQL, ["kind", "pos"]),
    (RR.classification_metrics, ES.CLASSIFICATION_METRICS_SQL, None),
    (RR.roc_auc, ES.ROC_AUC_SQL, None),
    (RR.pr_curve, ES.PR_CURVE_SQL, ["threshold"]),
    (RR.best_f1_threshold, ES.BEST_F1_THRESHOLD_SQL, None),
    (RR.score_summary, ES.SCORE_SUMMARY_SQL, None),
    (RR.score_summary_by_class, ES.SCORE_SUMMARY_BY_CLASS_SQL, ["on_watchlist"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_risk_report_matches_sql(spark, table_dir, job, sql, key):
    assert_same(job(spark, table_dir), sql, table_dir, key)


@pytest.mark.parametrize("job,sql,key", [c for c in CASES if c[0] in (RR.account_risk, RR.pr_curve, RR.roc_auc)])
def test_many_order_ranges_give_same_result(spark, table_dir, job, sql, key, monkeypatch):
    """Positions and running sums agree when the order is cut into many ranges."""
    monkeypatch.setattr(ordering, "ROWS_PER_BUCKET", 17)
    assert_same(job(spark, table_dir), sql, table_dir, key)


def test_evaluation_report_agrees_with_its_parts(spark, table_dir):
    report = RR.evaluation_report(spark, table_dir).collect()
    assert len(report) == 1
    r = report[0]
    c = RR.account_confusion(spark, table_dir).collect()[0]
    assert r["confusion_matrix"]["true_positives"] == c["true_positives"]
    assert r["dataset_stats"]["total_accounts"] == c["total_accounts"]
    stats = r["fraud_scores_stats"]
    assert [s["on_watchlist"] for s in stats] == [True, False]
    samples = RR.error_samples(spark, table_dir).orderBy("kind", "pos").collect()
    missed = [s["acct_nbr"] for s in samples if s["kind"] == "missed"]
    assert r["missed_fraud_sample"] == missed
    assert len(r["false_alarm_sample"]) <= 10


def test_approx_summary_within_rank_bound(spark, table_dir):
    import duckdb

    row = RR.approx_score_summary(spark, table_dir).collect()[0]
    scores = RR.rule_scores(spark, table_dir).select("acct_nbr", "p")
    txn = spark.read.parquet(f"{table_dir}/txn_detail.parquet").select("acct_nbr")
    values = sorted(r["p"] for r in txn.join(scores, "acct_nbr").collect())
    n = len(values)
    assert row["count"] == n
    con = duckdb.connect()
    for name, q in (("q25", 0.25), ("median", 0.5), ("q75", 0.75)):
        lo = values[max(0, int((q - 0.01) * n) - 1)]
        hi = values[min(n - 1, int((q + 0.01) * n) + 1)]
        assert lo <= row[name] <= hi, (name, lo, row[name], hi)
    con.close()


def test_threshold_sweep_matches_confusion(spark, table_dir):
    """Each sweep row equals the confusion counts at its threshold."""
    from acctsentry.operators import evaluation as EV
    from acctsentry.plans.risk_reports import rule_scores

    scores = rule_scores(spark, table_dir)
    alerts = spark.read.parquet(f"{table_dir}/alert_list.parquet")
    sweep = {r["threshold"]: r for r in EV.threshold_sweep(scores, alerts).collect()}
    distinct = {r["fraud_prob"] for r in scores.select("fraud_prob").distinct().collect()}
    assert set(sweep) == distinct | {-1.0}
    for t in sorted(sweep)[:: max(1, len(sweep) // 7)]:
        c = EV.account_confusion(scores, alerts, t).first()
        row = sweep[t]
        assert row["true_positives"] == c["true_positives"]
        assert row["false_positives"] == c["false_positives"]
        assert row["alerts"] == c["predicted_fraud_accounts"]
        m = EV.account_metrics(EV.account_confusion(scores, alerts, t)).first()
        assert abs(row["precision"] - m["precision"]) < 1e-12 and abs(row["recall"] - m["recall"]) < 1e-12


def test_branch_risk_summary_by_brute_force(spark):
    from acctsentry.operators import ranking as RK

    # Made-up lines for the test: one busy branch, an unscored account.
    txn = spark.createDataFrame(
        [("B1", "A1")] * 5 + [("B1", "A2")] * 2 + [("B2", "A2"), ("B2", "A3"), ("B3", "A9")],
        "branch_no string, acct_nbr string",
    )
    risk = spark.createDataFrame([("A1", 0.9), ("A2", 0.2), ("A3", 0.7)], "acct_nbr string, fraud_prob double")
    got = {r["branch_no"]: r for r in RK.branch_risk_summary(txn, risk, 0.5).collect()}
    assert (got["B1"]["accounts"], got["B1"]["high_risk_accounts"], got["B1"]["transactions"],
            got["B1"]["high_risk_transactions"]) == (2, 1, 7, 5)
    assert got["B2"]["high_risk_account_share"] == 0.5 and got["B2"]["high_risk_transaction_share"] == 0.5
    assert got["B3"]["high_risk_accounts"] == 0 and got["B3"]["high_risk_transactions"] == 0


def test_unit_summary_skips_rows_without_a_unit(spark):
    from acctsentry.operators import ranking as RK

    # Made-up counter lines for the test; None is a line without a teller.
    txn = spark.createDataFrame([("E1", "A1"), ("E1", "A2"), (None, "A1"), ("E2", "A2")], "emp_no string, acct_nbr string")
    risk = spark.createDataFrame([("A1", 0.9), ("A2", 0.1)], "acct_nbr string, fraud_prob double")
    got = {r["emp_no"]: r for r in RK.branch_risk_summary(txn, risk, 0.5, by="emp_no").collect()}
    assert set(got) == {"E1", "E2"}
    assert got["E1"]["high_risk_transactions"] == 1 and got["E1"]["transactions"] == 2
