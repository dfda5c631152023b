"""Feature reports against brute-force DuckDB statements over raw rows."""

from __future__ import annotations

import pytest

from acctsentry.operators import features as FT
from acctsentry.operators import features_sql as FS
from acctsentry.operators import snapshots as SN
from acctsentry.plans import feature_reports as FR
from tests.compare import assert_same

CASES = [
    (FR.amount_stats, FS.AMOUNT_STATS_SQL, ["acct_nbr"]),
    (FR.balance_usage, FS.BALANCE_USAGE_SQL, ["acct_nbr"]),
    (FR.large_tx_ratio, FS.LARGE_TX_RATIO_SQL, ["acct_nbr"]),
    (FR.amount_zscore, FS.AMOUNT_ZSCORE_SQL, ["row_id"]),
    (FR.night_activity, FS.NIGHT_ACTIVITY_SQL, ["acct_nbr"]),
    (FR.tx_intervals, FS.TX_INTERVALS_SQL, ["acct_nbr"]),
    (FR.daily_frequency, FS.DAILY_FREQUENCY_SQL, ["acct_nbr"]),
    (FR.risky_channel_usage, FS.RISKY_CHANNEL_USAGE_SQL, ["acct_nbr"]),
    (FR.channel_diversity, FS.CHANNEL_DIVERSITY_SQL, ["acct_nbr"]),
    (FR.main_channel, FS.MAIN_CHANNEL_SQL, ["acct_nbr"]),
    (FR.channel_switch_ratio, FS.CHANNEL_SWITCH_RATIO_SQL, ["acct_nbr"]),
    (FR.counterparty_counts, FS.COUNTERPARTY_COUNTS_SQL, ["acct_nbr"]),
    (FR.top_counterparty_share, FS.TOP_COUNTERPARTY_SHARE_SQL, ["acct_nbr"]),
    (FR.counterparty_diversity, FS.COUNTERPARTY_DIVERSITY_SQL, ["acct_nbr"]),
    (FR.device_reuse, FS.DEVICE_REUSE_SQL, ["acct_nbr"]),
    (FR.account_markers, FS.ACCOUNT_MARKERS_SQL, ["acct_nbr"]),
    (FR.risk_score, FS.RISK_SCORE_SQL, ["acct_nbr"]),
    (FR.account_features, FS.ACCOUNT_FEATURES_SQL, ["acct_nbr"]),
    (FR.normalize_time, FS.NORMALIZE_TIME_SQL, ["row_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_feature_report_matches_sql(spark, table_dir, job, sql, key):
    assert_same(job(spark, table_dir), sql, table_dir, key)


def test_switch_ratio_independent_of_segment_size(spark, table_dir):
    txn = spark.read.parquet(f"{table_dir}/txn_detail.parquet")
    assert_same(FT.channel_switch_ratio(txn, 7), FS.CHANNEL_SWITCH_RATIO_SQL, table_dir, ["acct_nbr"])


def test_features_do_not_depend_on_partitioning(spark, table_dir):
    txn = spark.read.parquet(f"{table_dir}/txn_detail.parquet")
    acct = spark.read.parquet(f"{table_dir}/acct_list.parquet")
    a = FT.account_features(txn, acct).orderBy("acct_nbr").collect()
    b = FT.account_features(txn.repartition(13).sortWithinPartitions("tx_amt"), acct.repartition(3)).orderBy(
        "acct_nbr"
    ).collect()
    assert a == b


def test_approx_counterparty_counts_within_bound(spark, table_dir):
    got = {r["acct_nbr"]: r for r in FR.approx_counterparty_counts(spark, table_dir).collect()}
    exact = {r["acct_nbr"]: r for r in FR.counterparty_counts(spark, table_dir).collect()}
    assert got.keys() == exact.keys()
    for acct, r in got.items():
        e = exact[acct]
        assert r["total_transactions"] == e["total_transactions"]
        diff = abs(r["approx_unique_counterparties"] - e["unique_counterparties"])
        assert diff <= max(1, 0.1 * e["unique_counterparties"])
        assert (r["approx_unique_counterparties"] == 0) == (e["unique_counterparties"] == 0)


def test_expand_features_keeps_rows(spark, table_dir):
    out = FR.expand_features(spark, table_dir)
    txn = spark.read.parquet(f"{table_dir}/txn_detail.parquet")
    assert out.count() == txn.count()
    assert out.select("row_id").distinct().count() == txn.count()
    assert out.dropna().count() == txn.count()


def test_feature_plan_stays_in_the_jvm(spark, table_dir):
    """The feature plan has no Python evaluation step and reads only the
    transaction columns it needs."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        FR.account_features(spark, table_dir).explain("formatted")
    plan = buf.getvalue()
    assert "Scan parquet" in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "emp_no" not in plan and "mb_check" not in plan


def test_features_read_the_transactions_four_times(spark, table_dir):
    features = FR.account_features(spark, table_dir)
    features.collect()
    final = features._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    scans = [line for line in final.splitlines() if "FileScan" in line and "txn_detail" in line]
    assert len(scans) == 4


def test_prepared_rows_give_the_same_features(spark, table_dir):
    """Rows that carry their month's flags give what the snapshots give."""
    txn = spark.read.parquet(f"{table_dir}/txn_detail.parquet")
    accounts = spark.read.parquet(f"{table_dir}/acct_list.parquet")
    customers = spark.read.parquet(f"{table_dir}/cust_profile.parquet")
    prepared = SN.assemble_transactions(txn, accounts, customers)
    want = FT.account_features(txn, accounts).orderBy("acct_nbr").collect()
    assert FT.account_features_prepared(prepared).orderBy("acct_nbr").collect() == want


def test_channel_switches_sort_narrow_rows(spark, table_dir):
    """Only the account, day, segment, row id and channel of single rows are sorted."""
    plan = FR.channel_switch_ratio(spark, table_dir)._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "Window" or "row_id" not in plan.simpleString(1000):
        plan = plan.children().head()
    while plan.nodeName() == "Window":
        plan = plan.children().head()
    assert plan.output().size() <= 5


def test_approx_counterparty_counts_keep_few_values_exactly(spark):
    """With made-up accounts of 150 counterparties each, sketches that start small
    hold every value, which cells of a fixed number don't."""
    rows = spark.range(6000).selectExpr("concat('ACCT', id % 40) AS acct_nbr", "concat('OTHER', id) AS own_trans_acct")
    counts = FT.approx_counterparty_counts(rows).select("approx_unique_counterparties").distinct().collect()
    assert [r[0] for r in counts] == [150]
