"""Streaming jobs: a stop after each micro-batch and a restart from the
checkpoint give the same final rows as one batch run."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from acctsentry import schema as S
from acctsentry.operators import responses as R
from acctsentry.streaming import indicators as SI
from acctsentry.streaming import replies as SR


def _arrive_in_parts(spark, table_dir, name, order_col, run, parts=4):
    """Land a table in ``parts`` files, one after another in ``order_col``
    order, and stop and restart the stream (``run``) after each arrival."""
    base = f"{spark.conf.get('spark.checkpoint.dir')}/landing-{uuid.uuid4().hex[:8]}"
    df = spark.read.parquet(f"{table_dir}/{name}.parquet")
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{base}/in/part{p}")
        run(base).awaitTermination()
    # A restart with nothing new must not change the result.
    run(base).awaitTermination()
    return base


def test_reply_stream_restarts_exactly_once(spark, table_dir):
    R.apply_parse_conf(spark)

    def run(base):
        # Each arrival is a sub-folder of the landing folder.
        return SR.start_reply_analysis(spark, f"{base}/in/*", f"{base}/out", f"{base}/chk")

    base = _arrive_in_parts(spark, table_dir, "llm_replies", "received_at", run)
    got = SR.read_reply_analysis(spark, f"{base}/out").select(*R.ANALYSIS_COLUMNS)
    want = R.analyze_responses(spark.read.parquet(f"{table_dir}/llm_replies.parquet"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_indicator_stream_restarts_without_double_counting(spark, table_dir):
    acct = spark.read.parquet(f"{table_dir}/acct_list.parquet")

    def run(base):
        return SI.start_risk_indicators(spark, f"{base}/in/*", f"{base}/out", f"{base}/chk", full_every=2)

    base = _arrive_in_parts(spark, table_dir, "txn_detail", "row_id", run)
    assert spark.read.parquet(f"{base}/out/full").select("batch_id").distinct().count() == 2
    got = SI.current_indicators(spark, f"{base}/out", acct)
    txn = spark.read.parquet(f"{table_dir}/txn_detail.parquet")
    want = SI.indicator_aggregation(txn, acct).select(*SI.INDICATOR_COLUMNS)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.count() == txn.select(S.ACCT).distinct().count()


def test_files_that_have_arrived_share_a_batch(spark, root):
    """Many small files don't make many batches; a given number of files does."""
    base = f"{spark.conf.get('spark.checkpoint.dir')}/landing-{uuid.uuid4().hex[:8]}"
    spark.read.parquet(f"{root}/sf0.001/txn_detail.parquet").repartition(6).write.parquet(f"{base}/in")
    SI.start_risk_indicators(spark, f"{base}/in", f"{base}/out", f"{base}/chk").awaitTermination()
    SI.start_risk_indicators(spark, f"{base}/in", f"{base}/out2", f"{base}/chk2", max_files_per_trigger=3).awaitTermination()
    assert [spark.read.parquet(f"{base}/{out}/updates").select("batch_id").distinct().count() for out in ("out", "out2")] == [1, 2]
    assert sorted(SI.latest_counts(spark, f"{base}/out").collect()) == sorted(SI.latest_counts(spark, f"{base}/out2").collect())


def test_replies_that_have_arrived_share_a_batch(spark, root):
    base = f"{spark.conf.get('spark.checkpoint.dir')}/landing-{uuid.uuid4().hex[:8]}"
    replies = spark.read.parquet(f"{root}/sf0.001/llm_replies.parquet")
    replies.repartition(6).write.parquet(f"{base}/in")
    query = SR.start_reply_analysis(spark, f"{base}/in", f"{base}/out", f"{base}/chk")
    query.awaitTermination()
    assert sum(p.numInputRows > 0 for p in query.recentProgress) == 1
    assert SR.read_reply_analysis(spark, f"{base}/out").count() == replies.count()
