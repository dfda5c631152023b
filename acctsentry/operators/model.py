"""The account fraud classifier: split, fit, score, save and restore.

Training rows are accounts, not transactions: one row per account with its
32 features, its watch-list label and a weight (the account's transaction
count, times ``POSITIVE_WEIGHT`` for listed accounts), so a busy account
counts as much as its transactions without copying its row once per
transaction.  The classifier is a model of MLlib's gradient-boosted trees, grown
by :mod:`acctsentry.operators.boosting`.

Boosting stops once ``PATIENCE`` rounds have brought no better ROC area on the
validation split, and the model keeps the trees up to the best round.  One pass
over the validation rows gives the area after every round so far; while that is
too short to tell, boosting goes on from the same trees for the rounds that are
left to wait for.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from acctsentry import schema as S
from acctsentry.operators.boosting import BoostedTrees, Boosting
from acctsentry.operators.features import NIGHT_HOURS, RISKY_CHANNELS
from acctsentry.operators.ordering import add_positions

ACCT = S.ACCT
LABEL = S.LABEL
SEED = 42
# Shares of each label's accounts held out: a fifth for test, then a fifth
# of the rest for validation (64/16/20 overall).
TEST_PARTS = 5
VALIDATION_PARTS = 5
POSITIVE_WEIGHT = 10.0
# Boosted-tree settings: depth 7, learning rate 0.03, 80% row and feature
# subsamples, at most 1500 rounds.
TREE_PARAMS = {
    "maxDepth": 7,
    "stepSize": 0.03,
    "subsamplingRate": 0.8,
    "featureSubsetStrategy": "0.8",
    "maxIter": 1500,
    "seed": SEED,
}
# Rounds without a better validation score before boosting stops, and the
# rounds before the first look at it.
PATIENCE = 50
FIRST_ROUNDS = 60
# Trees that score the validation rows in one projection.
TREES_AT_ONCE = 100
# Validation scores are compared to this many parts of one, as they are published.
SCORE_PARTS = 10_000
# Accounts per partition of the fitted data, some 40 MB: a job for every level of
# a tree costs more than counting this many rows, so small training sets use few
# partitions and large ones spread over the cluster.
ROWS_PER_FIT_PARTITION = 500_000
# Validation accounts per partition: each is scored by hundreds of trees.
ROWS_PER_SCORE_PARTITION = 10_000
DEFAULT_THRESHOLD = 0.5
SETTINGS_FILE = "settings"


def split_sizes(n: int) -> tuple[int, int]:
    """(test, validation) counts for a label with ``n`` accounts."""
    test = (n + TEST_PARTS - 1) // TEST_PARTS
    rest = n - test
    return test, (rest + VALIDATION_PARTS - 1) // VALIDATION_PARTS


def stratified_split(accounts: DataFrame, label: str = LABEL, seed: int = SEED) -> DataFrame:
    """Assign each account to 'train', 'validation' or 'test' per label.

    Accounts are ordered within their label by a seeded hash of the account
    key (ties by the key), so the assignment depends only on the seed and
    the set of accounts, not on row order or partitioning.  Positions come
    from :func:`add_positions`, which numbers rows in parallel ranges.
    """
    keyed = accounts.select(ACCT, F.col(label).cast("int").alias(label)).withColumn(
        "_h", F.xxhash64(F.lit(seed), F.col(ACCT))
    )
    counts = {r[label]: r["n"] for r in keyed.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n_total = sum(counts.values())
    positioned = add_positions(keyed, [(label, True), ("_h", True), (ACCT, True)], "_pos", n=n_total)
    offset, start, cut_test, cut_val = 0, F.lit(0), F.lit(0), F.lit(0)
    for value in sorted(counts):
        n = counts[value]
        test, val = split_sizes(n)
        is_label = F.col(label) == F.lit(value)
        start = F.when(is_label, F.lit(offset)).otherwise(start)
        cut_test = F.when(is_label, F.lit(test)).otherwise(cut_test)
        cut_val = F.when(is_label, F.lit(test + val)).otherwise(cut_val)
        offset += n
    within = F.col("_pos") - start
    split = F.when(within <= cut_test, F.lit("test")).when(within <= cut_val, F.lit("validation")).otherwise(
        F.lit("train")
    )
    return positioned.select(ACCT, label, split.alias("split"))


def with_weights(rows: DataFrame, count: str = "row_weight", label: str = LABEL) -> DataFrame:
    """Add ``weight``: the transaction count, times the positive weight for
    listed accounts."""
    factor = F.when(F.col(label) == 1, F.lit(POSITIVE_WEIGHT)).otherwise(F.lit(1.0))
    return rows.withColumn("weight", F.col(count).cast("double") * factor)


def classifier_pipeline(features: Sequence[str] = S.FEATURES, params: dict | None = None) -> Pipeline:
    """Feature vector assembly and the weighted boosted-tree classifier."""
    settings = dict(TREE_PARAMS, **(params or {}))
    return Pipeline(stages=[feature_vector(features), BoostedTrees(features, LABEL, "weight", settings)])


def feature_vector(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")


def auc_by_rounds(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rounds, auc``: the ROC area over ``rows`` of the model's first tree, its
    first two, and so on; null where the rows hold one label only.

    Scores are compared at four decimals, equal ones counting one half.  Each
    task counts the labels at every score, so only counts are shuffled.
    """
    assembler, boosted = model.stages
    scored = assembler.transform(rows).select(LABEL, "features", F.lit(0.0).alias("margin"))
    counts = None
    for first in range(0, boosted.getNumTrees, TREES_AT_ONCE):
        trees = boosted.trees[first : first + TREES_AT_ONCE]
        weights = np.array(boosted.treeWeights[first : first + TREES_AT_ONCE])
        if first:
            scored = scored.checkpoint()
        columns = [f"tree_{i}" for i in range(len(trees))]
        for tree, column in zip(trees, columns):
            scored = tree.setPredictionCol(column).transform(scored)
        part = scored.select(LABEL, "margin", *columns).mapInArrow(_count_labels(first, weights), "rounds int, score int, pos long, neg long")
        counts = part if counts is None else counts.union(part)
        step = sum((F.col(c) * float(w) for c, w in zip(columns, weights)), F.col("margin"))
        scored = scored.select(LABEL, "features", step.alias("margin"))
    groups = counts.groupBy("rounds", "score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    # At most SCORE_PARTS + 1 rows for each number of rounds.
    below = F.sum("neg").over(Window.partitionBy("rounds").orderBy("score")) - F.col("neg") / 2
    areas = groups.withColumn("good", F.col("pos") * below).groupBy("rounds").agg(F.sum("good").alias("good"), (F.sum("pos") * F.sum("neg")).alias("pairs"))
    return areas.select("rounds", F.when(F.col("pairs") > 0, F.col("good") / F.col("pairs")).alias("auc"))


def _count_labels(first: int, weights: np.ndarray):
    """For each number of trees, how many rows of each label have each score."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column(0).to_numpy() == 1
            steps = np.column_stack([c.to_numpy() for c in batch.columns[2:]]) * weights
            margins = batch.column(1).to_numpy()[:, None] + np.cumsum(steps, axis=1)
            scores = np.rint(SCORE_PARTS / (1 + np.exp(-2 * margins))).astype(np.int64)
            keys = scores + np.arange(len(weights)) * (SCORE_PARTS + 1)
            found, where = np.unique(keys, return_inverse=True)
            total = np.bincount(where.ravel(), minlength=len(found))
            pos = np.bincount(where.reshape(keys.shape)[label].ravel(), minlength=len(found))
            rounds = first + 1 + found // (SCORE_PARTS + 1)
            yield pa.RecordBatch.from_pydict(
                {"rounds": rounds.astype(np.int32), "score": (found % (SCORE_PARTS + 1)).astype(np.int32), "pos": pos, "neg": total - pos}
            )

    return count


def first_rounds(model: PipelineModel, rounds: int) -> PipelineModel:
    """The model with its first ``rounds`` trees only."""
    assembler, boosted = model.stages
    context = SparkSession.getActiveSession().sparkContext
    jvm, gateway, java = context._jvm, context._gateway, boosted._java_obj
    trees = gateway.new_array(jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, rounds)
    weights = gateway.new_array(jvm.double, rounds)
    for i, (tree, weight) in enumerate(zip(java.trees()[:rounds], boosted.treeWeights)):
        trees[i], weights[i] = tree, weight
    shorter = GBTClassificationModel(jvm.org.apache.spark.ml.classification.GBTClassificationModel(java.uid(), trees, weights))
    return PipelineModel([assembler, shorter])


def best_round(areas: Sequence[float], patience: int) -> int:
    """The number of the first round that none of the ``patience`` rounds after
    it beats, or of the best one if no round has had so many after it."""
    best = 0
    for i, area in enumerate(areas):
        if area > areas[best]:
            best = i
        elif i - best >= patience:
            break
    return best + 1


def fit_classifier(
    rows: DataFrame,
    features: Sequence[str] = S.FEATURES,
    params: dict | None = None,
    patience: int = PATIENCE,
    first_run: int = FIRST_ROUNDS,
) -> PipelineModel:
    """Fit on the rows of the train split (``split`` column) and keep the trees
    up to the first round whose ROC area on the validation split none of the next
    ``patience`` rounds beats, or the best of the most rounds allowed.  If the
    validation split lacks a label, ``patience`` rounds are kept.

    The train rows are hash-partitioned by account into a number of partitions
    that follows their count and sorted within each partition, so the
    row subsamples (drawn per partition from the seed) repeat from run to
    run whatever the upstream partitioning and the number of cores.
    """
    selected = rows.where(F.col("split").isin("train", "validation")).select(
        ACCT, "split", *features, F.col(LABEL).cast("double").alias(LABEL), "weight"
    )
    train, held_out = (selected.where(F.col("split") == split) for split in ("train", "validation"))
    parts = max(1, -(-selected.count() // ROWS_PER_FIT_PARTITION))
    fit_rows = train.repartition(parts, ACCT).sortWithinPartitions(ACCT).drop(ACCT).persist()
    score_parts = max(1, -(-held_out.count() // ROWS_PER_SCORE_PARTITION))
    score_rows = held_out.repartition(score_parts, ACCT).drop(ACCT).persist()
    settings = dict(TREE_PARAMS, **(params or {}))
    most = settings["maxIter"]
    rounds = min(first_run, most)
    boosting = Boosting(fit_rows, features, LABEL, "weight", settings)
    try:
        while True:
            boosting.grow(rounds)
            model = PipelineModel([feature_vector(features), boosting.model()])
            by_rounds = auc_by_rounds(model, score_rows).where("auc IS NOT NULL")
            areas = [r["auc"] for r in by_rounds.orderBy("rounds").collect()]
            keep = best_round(areas, patience) if areas else min(patience, rounds)
            if not areas or rounds == most or rounds - keep >= patience:
                return first_rounds(model, keep)
            rounds = min(keep + patience, most)
    finally:
        boosting.close()
        fit_rows.unpersist()
        score_rows.unpersist()


def score_accounts(model: PipelineModel, rows: DataFrame, keep: Iterable[str] = (ACCT,)) -> DataFrame:
    """``keep`` columns and ``p``, the probability of label 1."""
    scored = model.transform(rows)
    return scored.select(*keep, vector_to_array(F.col("probability"))[1].alias("p"))


def feature_importance(model: PipelineModel, features: Sequence[str] = S.FEATURES) -> DataFrame:
    """One row per feature: importance (sums to 1, or all 0 without splits)
    and its rank, highest first, ties by name."""
    gbt = model.stages[-1]
    values = gbt.featureImportances.toArray().tolist()
    spark = SparkSession.getActiveSession()
    rows = [(name, float(values[i]) if i < len(values) else 0.0) for i, name in enumerate(features)]
    ranked = sorted(rows, key=lambda r: (-r[1], r[0]))
    out = [(name, imp, i + 1) for i, (name, imp) in enumerate(ranked)]
    return spark.createDataFrame(out, "feature string, importance double, rank int")


def label_correlation(
    accounts: DataFrame, weight: str = "row_weight", label: str = LABEL, features: Sequence[str] = S.FEATURES
) -> DataFrame:
    """Absolute Pearson correlation of each feature with the label over the
    transactions, computed from one row per account weighted by its count.

    Every transaction of an account carries the account's features and
    label, so the row-level correlation equals the weighted account-level
    one.  Means come first, then centred sums (no cancellation).  Null when
    the feature or the label is constant (its minimum equals its maximum).
    """
    w = F.col(weight).cast("double")
    means = accounts.agg(
        F.sum(w).alias("_w"),
        F.sum(w * F.col(label)).alias("_y"),
        F.min(label).alias("_ylo"),
        F.max(label).alias("_yhi"),
        *[F.sum(w * F.col(f)).alias(f"_x{i}") for i, f in enumerate(features)],
        *[F.min(f).alias(f"_lo{i}") for i, f in enumerate(features)],
        *[F.max(f).alias(f"_hi{i}") for i, f in enumerate(features)],
    )
    row = means.collect()[0]
    total = row["_w"] or 0.0
    if total == 0:
        spark = accounts.sparkSession
        return spark.createDataFrame([(f, None, i + 1) for i, f in enumerate(sorted(features))],
                                     "feature string, abs_correlation double, rank int")
    my = row["_y"] / total
    dy = F.col(label).cast("double") - F.lit(my)
    aggs = [F.sum(w * dy * dy).alias("_syy")]
    for i, f in enumerate(features):
        dx = F.col(f).cast("double") - F.lit(row[f"_x{i}"] / total)
        aggs += [F.sum(w * dx * dx).alias(f"_sxx{i}"), F.sum(w * dx * dy).alias(f"_sxy{i}")]
    sums = accounts.agg(*aggs)
    stack = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.when(
                    F.lit(row[f"_lo{i}"] != row[f"_hi{i}"] and row["_ylo"] != row["_yhi"])
                    & (F.col(f"_sxx{i}") > 0) & (F.col("_syy") > 0),
                    F.abs(F.col(f"_sxy{i}") / F.sqrt(F.col(f"_sxx{i}") * F.col("_syy"))),
                ).alias("abs_correlation"),
            )
            for i, f in enumerate(features)
        ]
    )
    per_feature = sums.select(F.explode(stack).alias("c")).select("c.feature", "c.abs_correlation")
    # One row per feature: a single ordered window is cheap here.
    order = Window.orderBy(F.col("abs_correlation").desc_nulls_last(), F.col("feature"))
    return per_feature.withColumn("rank", F.row_number().over(order).cast("int"))


def leakage_screen(correlations: DataFrame, limit: float = 0.9) -> DataFrame:
    """Features whose absolute correlation with the label exceeds ``limit``."""
    return correlations.where(F.col("abs_correlation") > F.lit(limit)).select("feature", "abs_correlation")


def save_model(
    model: PipelineModel,
    path: str,
    threshold: float | None,
    night_hours: Iterable[int] = NIGHT_HOURS,
    risky_channels: Iterable[str] = RISKY_CHANNELS,
    features: Sequence[str] = S.FEATURES,
) -> None:
    """Save the fitted pipeline under ``path/model`` and the threshold and
    feature settings as one JSON record under ``path/settings``."""
    model.write().save(f"{path}/model")
    save_settings(path, threshold, night_hours, risky_channels, features)


def save_settings(
    path: str,
    threshold: float | None,
    night_hours: Iterable[int] = NIGHT_HOURS,
    risky_channels: Iterable[str] = RISKY_CHANNELS,
    features: Sequence[str] = S.FEATURES,
) -> None:
    """Save the threshold and feature settings as one JSON record under
    ``path/settings`` (read back by :func:`load_settings`)."""
    spark = SparkSession.getActiveSession()
    settings = {
        "threshold": threshold,
        "night_hours": [int(h) for h in night_hours],
        "risky_channels": [str(c) for c in risky_channels],
        "features": list(features),
    }
    spark.createDataFrame([(json.dumps(settings),)], "settings string").coalesce(1).write.mode(
        "errorifexists"
    ).text(f"{path}/{SETTINGS_FILE}")


def load_settings(spark: SparkSession, path: str) -> dict:
    """Saved settings, with defaults for anything missing or unreadable:
    threshold 0.5, night hours 0..5, risky channels 15, 17 and 18."""
    defaults = {
        "threshold": DEFAULT_THRESHOLD,
        "night_hours": list(NIGHT_HOURS),
        "risky_channels": list(RISKY_CHANNELS),
        "features": list(S.FEATURES),
    }
    try:
        lines = [r["value"] for r in spark.read.text(f"{path}/{SETTINGS_FILE}").collect()]
        saved = json.loads(lines[0]) if lines else {}
    except Exception:  # missing or unreadable settings fall back to defaults
        saved = {}
    if not isinstance(saved, dict):
        saved = {}
    out = dict(defaults)
    for key, value in saved.items():
        if value is not None and key in out:
            out[key] = value
    try:
        out["threshold"] = float(out["threshold"])
    except (TypeError, ValueError):
        out["threshold"] = DEFAULT_THRESHOLD
    return out


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(f"{path}/model")
