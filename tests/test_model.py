"""The classifier operators: split sizes, weights, correlations, saving."""

from __future__ import annotations

import numpy as np
from acctsentry.operators import model as M
from acctsentry.plans import model_jobs as MJ
from acctsentry.plans import model_jobs_sql as MS
from tests.compare import assert_same


def test_split_sizes_and_repeatability(spark):
    rows = [(f"ACCT{i}", 1 if i % 7 == 0 else 0) for i in range(1, 301)]
    df = spark.createDataFrame(rows, "acct_nbr string, is_fraud int")
    a = {r["acct_nbr"]: r["split"] for r in M.stratified_split(df).collect()}
    b = {r["acct_nbr"]: r["split"] for r in M.stratified_split(df.repartition(5).orderBy("acct_nbr")).collect()}
    assert a == b
    for label in (0, 1):
        ids = [acct for acct, y in rows if y == label]
        n = len(ids)
        test, val = M.split_sizes(n)
        got = [a[i] for i in ids]
        assert got.count("test") == test == (n + 4) // 5
        assert got.count("validation") == val == (n - test + 4) // 5
        assert got.count("train") == n - test - val
    c = {r["acct_nbr"]: r["split"] for r in M.stratified_split(df, seed=7).collect()}
    assert c != a


def test_weighted_correlation_equals_row_correlation(spark):
    """Correlation from weighted account rows equals numpy over the
    expanded transaction rows."""
    feats = ["f1", "f2", "f3"]
    acc = [("A", 1.0, 3.0, 2.0, 1, 3), ("B", 2.0, 3.0, 5.0, 0, 1), ("C", 4.0, 3.0, 1.0, 0, 4), ("D", 0.5, 3.0, 7.0, 1, 2)]
    df = spark.createDataFrame(acc, "acct_nbr string, f1 double, f2 double, f3 double, is_fraud int, row_weight long")
    got = {r["feature"]: r for r in M.label_correlation(df, features=feats).collect()}
    expanded = [r for r in acc for _ in range(r[5])]
    y = np.array([r[4] for r in expanded], dtype=float)
    for j, f in enumerate(feats):
        x = np.array([r[1 + j] for r in expanded])
        if x.min() == x.max():
            assert got[f]["abs_correlation"] is None
        else:
            assert abs(got[f]["abs_correlation"] - abs(np.corrcoef(x, y)[0, 1])) < 1e-12
    assert got["f2"]["rank"] == 3


def test_label_statistics_match_sql(spark, table_dir):
    assert_same(MJ.class_balance(spark, table_dir), MS.CLASS_BALANCE_SQL, table_dir, ["is_fraud"])
    assert_same(MJ.label_correlation(spark, table_dir), MS.LABEL_CORRELATION_SQL, table_dir, ["feature"],
                rel=1e-7, abs_=1e-9)


def test_settings_fall_back_to_defaults(spark):
    base = spark.conf.get("spark.checkpoint.dir")
    got = M.load_settings(spark, f"{base}/no-such-run")
    assert got["threshold"] == M.DEFAULT_THRESHOLD
    assert list(got["night_hours"]) == [0, 1, 2, 3, 4, 5]
    assert [str(c) for c in got["risky_channels"]] == ["15", "17", "18"]


def test_train_save_restore_scores_identically(spark, root):
    out = MJ.model_save_load(spark, f"{root}/sf0.01").collect()
    assert out
    for r in out:
        assert r["prob_before"] == r["prob_after"]
        assert 0.0 <= r["prob_after"] <= 1.0
    report = MJ.train_fraud_model(spark, f"{root}/sf0.01").first()
    for c in ("validation_f1", "test_precision", "test_recall", "test_f1", "test_auc"):
        assert 0.0 <= report[c] <= 1.0
    ranked = MJ.score_january_accounts(spark, f"{root}/sf0.01").collect()
    keys = [(-r["fraud_prob"], r["acct_nbr"]) for r in ranked]
    assert keys == sorted(keys)


def test_holdout_auc_beats_bar_at_larger_scale(spark, root):
    """On the 0.1 scale tables the test split's ROC area is at least 0.75."""
    row = MJ.holdout_evaluation(spark, f"{root}/sf0.1").first()
    assert row["auc"] >= 0.75
    assert row["tn"] + row["fp"] + row["fn"] + row["tp"] == row["count"]
    assert 0.0 <= row["min"] <= row["max"] <= 1.0


def test_split_is_disjoint_and_complete(spark, root):
    table_dir = f"{root}/sf0.01"
    split = MJ.stratified_split(spark, table_dir)
    txn = spark.read.parquet(f"{table_dir}/txn_detail.parquet").where("tx_date <= 20088")
    accounts = {r["acct_nbr"] for r in txn.select("acct_nbr").distinct().collect()}
    rows = split.collect()
    assert len(rows) == len(accounts) == len({r["acct_nbr"] for r in rows})
    assert {r["split"] for r in rows} <= {"train", "validation", "test"}


def test_saved_threshold_reads_back(spark):
    base = spark.conf.get("spark.checkpoint.dir") + "/threshold-check"
    M.save_settings(base, 0.3125)
    got = M.load_settings(spark, base)
    assert got["threshold"] == 0.3125 and list(got["night_hours"]) == [0, 1, 2, 3, 4, 5]


def test_boosting_keeps_the_best_round_that_worse_ones_followed(spark):
    """On made-up rows, the ROC area of every number of trees equals the one
    counted over all pairs, and the fit keeps the first best number."""
    draw = np.random.default_rng(1)
    x = draw.normal(size=(600, 2))
    label = (x[:, 0] + draw.normal(size=600) > 1).astype(int)
    split = np.where(np.arange(600) % 3 == 0, "validation", "train")
    rows = spark.createDataFrame(
        [(f"ACCT{i}", float(a), float(b), int(y), 1.0, str(s)) for i, ((a, b), y, s) in enumerate(zip(x, label, split))],
        "acct_nbr string, f1 double, f2 double, is_fraud int, weight double, split string",
    )
    params = {"maxDepth": 2, "stepSize": 0.3, "maxIter": 24}
    kept = M.fit_classifier(rows, ["f1", "f2"], params, patience=6, first_run=8)
    n = kept.stages[-1].getNumTrees
    validation = rows.where("split = 'validation'")

    def area(model) -> float:
        scored = M.score_accounts(model, validation, ["is_fraud"]).toPandas()
        p, y = scored["p"].round(4).to_numpy(), scored["is_fraud"].to_numpy() == 1
        above, equal = p[y][:, None] > p[~y], p[y][:, None] == p[~y]
        return float((above + equal / 2).mean())

    train = rows.where("split = 'train'").repartition(1, "acct_nbr").sortWithinPartitions("acct_nbr")
    longest = M.classifier_pipeline(["f1", "f2"], params).fit(train)
    areas = {r["rounds"]: r["auc"] for r in M.auc_by_rounds(longest, validation).collect()}
    assert sorted(areas) == list(range(1, 25))
    for rounds in (1, 2, 9, 24):
        assert abs(areas[rounds] - area(M.first_rounds(longest, rounds))) < 1e-9
    followed = next(r for r in range(1, 25) if all(areas[k] <= areas[r] for k in range(1, min(24, r + 6) + 1)) and all(areas[k] < areas[r] for k in range(1, r)))
    assert n >= followed and areas[n] == max(areas[k] for k in range(1, min(24, n + 6) + 1))
    assert area(kept) == area(M.first_rounds(longest, n))
    # Without both labels there is nothing to compare: the patience window is kept.
    one_label = rows.where("split = 'train' OR is_fraud = 0")
    assert M.fit_classifier(one_label, ["f1", "f2"], params, patience=3, first_run=4).stages[-1].getNumTrees == 3


def test_boosting_fits_no_more_rounds_than_it_waits_for(spark, monkeypatch):
    """With made-up rows and validation areas: a better round that comes after the
    patience is over doesn't count, and a nearly finished wait isn't doubled."""
    rows = spark.createDataFrame(
        [(f"ACCT{i}", float(i % 10), i % 10 // 5, 1.0, "validation" if i % 3 == 0 else "train") for i in range(60)],
        "acct_nbr string, f1 double, is_fraud int, weight double, split string",
    )

    def runs(areas: list[float], patience: int) -> tuple[list[int], int]:
        fitted = []

        def given(model, _):
            fitted.append(model.stages[-1].getNumTrees)
            return spark.createDataFrame(list(enumerate(areas[: fitted[-1]], 1)), "rounds int, auc double")

        monkeypatch.setattr(M, "auc_by_rounds", given)
        kept = M.fit_classifier(rows, ["f1"], {"maxDepth": 1, "maxIter": 20}, patience, first_run=6)
        return fitted, kept.stages[-1].getNumTrees

    assert runs([0.5, 0.7, 0.6, 0.6, 0.6, 0.8] + [0.9] * 14, patience=3) == ([6], 2)
    assert runs([0.5, 0.6, 0.7, 0.7, 0.7, 0.75, 0.8, 0.9] + [0.8] * 12, patience=6) == ([6, 12, 14], 8)


def test_boosting_goes_on_from_the_trees_it_has(spark, monkeypatch):
    """With made-up rows and validation areas that rise for 12 rounds: every round
    is fitted once, and rows in several partitions give a working model too."""
    draw = np.random.default_rng(2)
    x = draw.normal(size=(400, 2))
    rows = spark.createDataFrame(
        [(f"ACCT{i}", float(a), float(b), int(a * b > 0), 1.0, "validation" if i % 4 == 0 else "train") for i, (a, b) in enumerate(x)],
        "acct_nbr string, f1 double, f2 double, is_fraud int, weight double, split string",
    )
    grown, add = [], M.Boosting._add_tree
    monkeypatch.setattr(M.Boosting, "_add_tree", lambda self: (grown.append(len(self.trees)), add(self))[1])
    real = M.auc_by_rounds
    for per_partition in (1000, 150):
        grown.clear()
        monkeypatch.setattr(M, "ROWS_PER_FIT_PARTITION", per_partition)
        monkeypatch.setattr(M, "auc_by_rounds", lambda model, _: spark.createDataFrame(
            [(r, min(r, 12) / 20) for r in range(1, model.stages[-1].getNumTrees + 1)], "rounds int, auc double"))
        kept = M.fit_classifier(rows, ["f1", "f2"], {"maxDepth": 3, "stepSize": 0.3, "maxIter": 40}, 5, first_run=4)
        assert grown == list(range(17)) and kept.stages[-1].getNumTrees == 12
        assert real(kept, rows.where("split = 'validation'")).where("rounds = 12").first()["auc"] > 0.9


def test_validation_rows_are_scored_in_parallel(spark, monkeypatch):
    """Made-up rows: the rows to fit stay together, those to score are spread."""
    rows = spark.createDataFrame(
        [(f"ACCT{i}", float(i % 9), i % 2, 1.0, "validation" if i % 4 == 0 else "train") for i in range(400)],
        "acct_nbr string, f1 double, is_fraud int, weight double, split string",
    )
    seen, real = [], M.auc_by_rounds
    monkeypatch.setattr(M, "ROWS_PER_SCORE_PARTITION", 30)
    monkeypatch.setattr(M, "auc_by_rounds", lambda model, held_out: (seen.append(held_out), real(model, held_out))[1])
    M.fit_classifier(rows, ["f1"], {"maxDepth": 1, "maxIter": 2}, 1, first_run=2)
    assert seen[0].rdd.getNumPartitions() == 4 and seen[0].count() == 100
