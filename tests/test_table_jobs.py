"""Table jobs against DuckDB statements, plus hand-made edge rows."""

from __future__ import annotations

import csv
import io

import pytest
from acctsentry.operators import categories as CT
from acctsentry.operators import features as FT
from acctsentry.operators import ordering
from acctsentry.plans import feature_reports as FR
from acctsentry.plans import reply_reports as RP


# Made-up transaction lines for the test: blanks, bad hours and copies.
EDGE_ROWS = [
    (1, "A1", None, 20060, 3, 1, 10.0, 5.0, None, None, 15, 1, "B1", None, None, None, 0, 0, "Sunday"),
    (2, "  ", None, 20060, 3, 1, 10.0, 5.0, None, None, 15, 1, "B1", None, None, None, 0, 0, "Sunday"),
    (3, None, None, 20060, 3, 1, 10.0, 5.0, None, None, 15, 1, "B1", None, None, None, 0, 0, "Sunday"),
    (4, "A1", None, None, 3, 1, 10.0, 5.0, None, None, 15, 1, "B1", None, None, None, 0, 0, "Sunday"),
    (5, "A1", None, 20060, 24, 1, 10.0, 5.0, None, None, 15, 1, "B1", None, None, None, 0, 0, "Sunday"),
    (6, "A1", None, 20060, None, 1, 10.0, 5.0, None, None, 15, 1, "B1", None, None, None, 0, 0, "Sunday"),
    (7, "A1", None, 20060, 3, 1, 10.0, 5.0, None, None, 15, 1, "B1", None, None, None, 0, 0, "Sunday"),
    (8, "a1", None, 20060, 3, 1, 10.0, 5.0, None, None, 15, 1, "B1", None, None, None, 0, 0, "Sunday"),
]


def test_positions_over_many_ranges(spark):
    table = spark.range(5000).selectExpr("id", "(id * 7919) % 5000 AS k")
    found = ordering.add_positions(table, [("k", False), ("id", True)], rows_per_bucket=50).collect()
    assert all(row["pos"] == 5000 - row["k"] for row in found) and len(found) == 5000


def test_category_codes_code_point_order(spark):
    fit = spark.createDataFrame([("B2",), ("B10",), ("b1",), (None,), ("B10",)], "branch_no string")
    codes = CT.fit_codes(fit.withColumn("day_of_week", fit["branch_no"]), CT.CODED_COLUMNS)
    got = {(r["column"], r["value"]): r["code"] for r in codes.collect()}
    assert got[("branch_no", "B10")] == 0 and got[("branch_no", "B2")] == 1 and got[("branch_no", "b1")] == 2
    apply = spark.createDataFrame([("B2", "x"), (None, "B10"), ("Z", None)], "branch_no string, day_of_week string")
    out = CT.apply_codes(apply, codes, CT.CODED_COLUMNS).collect()
    assert sorted((r["branch_code"], r["weekday_code"]) for r in out) == [(-1, -1), (-1, 0), (1, -1)]


def test_account_master_keeps_latest_values(spark, table_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{table_dir}/acct_list.parquet").select(
        "acct_nbr", "snap_ym", "cust_id", "cancel_no_contact", "is_digital", "acct_open_dt").distinct().collect()]
    newest, want = max(r[1] for r in rows), {}
    for acct, month, *values in sorted(rows, key=lambda r: r[:2]):
        first = want[acct][4] if acct in want else month
        want[acct] = (*values, first, month, month == newest)
    master = FR.merge_account_snapshots(spark, table_dir)
    assert {r[0]: tuple(r)[1:] for r in master.collect()} == want
    # Merging the same months into the finished master changes nothing.
    again = FR.merge_account_snapshots(spark, table_dir, master.drop("in_latest"))
    assert {r[0]: tuple(r)[1:] for r in again.collect()} == want


def test_training_rows_join_features_labels_and_counts(spark, table_dir):
    txn = spark.read.parquet(f"{table_dir}/txn_detail.parquet").where("tx_date <= 20088")
    listed = {r[0] for r in spark.read.parquet(f"{table_dir}/alert_list.parquet").select("acct_nbr").collect()}
    counts = {r[0]: r[1] for r in txn.groupBy("acct_nbr").count().collect()}
    features = {r[0]: tuple(r) for r in FT.account_features(txn, spark.read.parquet(f"{table_dir}/acct_list.parquet")).collect()}
    rows = FR.account_training_rows(spark, table_dir).collect()
    assert len(rows) == len(counts)
    for row in rows:
        assert tuple(row)[:33] == features[row["acct_nbr"]]
        assert (row["is_fraud"], row["row_weight"]) == (int(row["acct_nbr"] in listed), counts[row["acct_nbr"]])


def test_written_reply_analysis_reads_back(spark, table_dir):
    written, direct = RP.analyze_reply_table(spark, table_dir), RP.analyze_responses(spark, table_dir)
    assert written.columns == direct.columns and written.count() == direct.count()
    assert written.exceptAll(direct).isEmpty() and direct.exceptAll(written).isEmpty()


def test_writing_a_folder_for_each_outcome_sorts_nothing(spark):
    """A sort would hold a task's rows in memory."""
    spark.sql("CREATE TABLE outcomes (n long, outcome string) USING parquet PARTITIONED BY (outcome)")
    plan = spark.sql("EXPLAIN INSERT INTO outcomes SELECT id, IF(id % 2 = 0, 'clean', 'quarantine') FROM range(9)").first()[0]
    assert "WriteFiles" in plan and "Sort" not in plan
