"""Scoring jobs that share one saved model, checked against each other and
against plain Python."""

from __future__ import annotations

import pytest

from acctsentry.operators import model as M
from acctsentry.operators.snapshots import assemble_transactions
from acctsentry.plans import model_jobs as MJ
from acctsentry.plans import model_jobs_sql as MS
from tests.compare import assert_same


@pytest.fixture(scope="module")
def folder(root) -> str:
    return f"{root}/sf0.01"


@pytest.fixture(scope="module")
def january(spark, folder) -> dict:
    """Rounded score and flag of each January account."""
    return {r["acct_nbr"]: r for r in MJ.score_january_accounts(spark, folder).collect()}


def test_every_january_row_carries_its_accounts_score(spark, folder, january):
    rows = MJ.score_rows(spark, folder).collect()
    txn = spark.read.parquet(f"{folder}/txn_detail.parquet").where("tx_date >= 20089")
    assert sorted(r["row_id"] for r in rows) == sorted(r[0] for r in txn.select("row_id").collect())
    threshold = M.load_settings(spark, MJ.saved_run(spark, folder))["threshold"]
    for r in rows:
        account = january[r["acct_nbr"]]
        assert abs(r["fraud_prob"] - account["fraud_prob"]) <= 5.1e-5
        assert r["is_fraud_predicted"] == account["is_fraud_predicted"] == int(r["fraud_prob"] > threshold)


def test_answer_file_marks_exact_keys_only(spark, folder, january):
    threshold = M.load_settings(spark, MJ.saved_run(spark, folder))["threshold"]
    roster = [r[0] for r in spark.read.parquet(f"{folder}/answer_roster.parquet").collect()]
    want = sorted((a, "Y" if a in january and january[a]["fraud_prob"] > threshold else "") for a in roster)
    assert sorted(map(tuple, MJ.fill_answer_file(spark, folder).collect())) == want


def test_importances_rank_all_features(spark, folder):
    rows = sorted(MJ.feature_importance(spark, folder).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == list(range(1, 33))
    assert rows == sorted(rows, key=lambda r: (-r["importance"], r["feature"]))
    assert sum(r["importance"] for r in rows) == pytest.approx(1) or all(r["importance"] == 0 for r in rows)


def test_leakage_screen_matches_sql(spark, folder):
    assert_same(MJ.leakage_screen(spark, folder), MS.LEAKAGE_SCREEN_SQL, folder, ["feature"])
    made_up = spark.createDataFrame([("a", 0.95), ("b", 0.9), ("c", None)], "feature string, abs_correlation double")
    assert [r["feature"] for r in M.leakage_screen(made_up).collect()] == ["a"]


def test_monthly_run_writes_what_it_reports(spark, folder, january):
    run = MJ.monthly_fraud_run(spark, folder).first()
    risk = spark.read.option("header", "true").csv(f"{run['output_dir']}/account_risk")
    answer = spark.read.csv(f"{run['output_dir']}/answer").collect()
    assert risk.count() == run["january_accounts"] == len(january)
    assert len(answer) - 1 == run["roster_rows"] and sum(r[1] == "Y" for r in answer) == run["roster_flagged"]
    assert spark.read.json(f"{run['output_dir']}/evaluation_report").count() == 1


def test_backtest_counts_every_newly_reported_account(spark, folder):
    row = MJ.out_of_time_backtest(spark, folder).first()
    reports = {}
    for r in spark.read.parquet(f"{folder}/alert_list.parquet").collect():
        reports[r["acct_nbr"]] = min(r["data_dt"], reports.get(r["acct_nbr"], r["data_dt"]))
    assert row["tp"] + row["fn"] == row["newly_reported"] == sum(day > 20088 for day in reports.values())
    january = spark.read.parquet(f"{folder}/txn_detail.parquet").where("tx_date >= 20089").select("acct_nbr").distinct().collect()
    assert row["scored_accounts"] == sum(reports.get(r[0], 99999) > 20088 for r in january)
