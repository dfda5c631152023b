"""Per-account risk indicators maintained over a transaction stream.

Transactions are read as a stream and feed a stateful aggregation keyed by
(account, snapshot month).  No watermark is set: late postings are counted
like any other row, and the state holds one row per account and month.

Each micro-batch emits the (account, month) counts it changed (update mode)
and appends them, tagged with the batch id, to an update log table.  The
current result takes the latest logged row of every (account, month) and
combines the months per account with the dormancy flag of each month's
account snapshot, so the stream itself is never joined row by row.  A batch that is re-run after a
failure carries the same id and the same values, so a repeated append
never double counts; the aggregation state and the source offsets live in
the checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from acctsentry import schema as S
from acctsentry.operators.features import NIGHT_HOURS, RISKY_CHANNELS
from acctsentry.operators.snapshots import account_snapshot, extract_month
from acctsentry.sources.tables import BATCH_BYTES

INDICATOR_COLUMNS = [
    "acct_nbr",
    "total_rows",
    "total_ip_reuse",
    "max_ip_reuse",
    "total_uuid_reuse",
    "max_uuid_reuse",
    "night_count",
    "risky_channel_count",
    "has_cancel_no_contact",
]


def transaction_stream(
    spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Transaction files in the folder ``source_dir`` whose names match
    ``file_glob``, as a stream, oldest file first.  A micro-batch takes files up
    to :data:`BATCH_BYTES`, or ``max_files_per_trigger`` files if that is given."""
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    return (
        spark.readStream.schema(S.TXN_SCHEMA)
        .option(*limit)
        .option("pathGlobFilter", file_glob)
        .parquet(source_dir)
    )


# Batches after which the log holds the counts of all accounts anew.
FULL_EVERY = 50

MONTH_COUNTS = [
    "total_rows",
    "total_ip_reuse",
    "max_ip_reuse",
    "total_uuid_reuse",
    "max_uuid_reuse",
    "night_count",
    "risky_channel_count",
]


def month_counts(
    txn: DataFrame,
    night_hours: Iterable[int] = NIGHT_HOURS,
    risky_channels: Iterable[str] = RISKY_CHANNELS,
) -> DataFrame:
    """Running counts per (account, snapshot month), batch or streaming.

    The stream is aggregated before anything is joined to it: partial
    aggregation shrinks a busy account's rows inside each task, so no raw
    rows are shuffled by a skewed key.
    """
    night = F.col("tx_time").isin([int(h) for h in night_hours])
    risky = F.col("channel_code").isin([int(c) for c in risky_channels])
    return txn.groupBy(S.ACCT, extract_month().alias("snap_ym")).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.sum("same_number_ip").cast("long").alias("total_ip_reuse"),
        F.max("same_number_ip").cast("int").alias("max_ip_reuse"),
        F.sum("same_number_uuid").cast("long").alias("total_uuid_reuse"),
        F.max("same_number_uuid").cast("int").alias("max_uuid_reuse"),
        F.count(F.when(night, F.lit(1))).alias("night_count"),
        F.count(F.when(risky, F.lit(1))).alias("risky_channel_count"),
    )


def combine_months(counts: DataFrame, acct_list: DataFrame) -> DataFrame:
    """One indicator row per account from its month counts; the dormancy
    flag comes from each month's account snapshot (exact repeats count
    once) and is the largest over the account's months."""
    snap = account_snapshot(acct_list).select(S.ACCT, "snap_ym", "cancel_no_contact")
    joined = counts.join(snap, [S.ACCT, "snap_ym"], "left")
    return joined.groupBy(S.ACCT).agg(
        F.sum("total_rows").cast("long").alias("total_rows"),
        F.sum("total_ip_reuse").cast("long").alias("total_ip_reuse"),
        F.max("max_ip_reuse").cast("int").alias("max_ip_reuse"),
        F.sum("total_uuid_reuse").cast("long").alias("total_uuid_reuse"),
        F.max("max_uuid_reuse").cast("int").alias("max_uuid_reuse"),
        F.sum("night_count").cast("long").alias("night_count"),
        F.sum("risky_channel_count").cast("long").alias("risky_channel_count"),
        F.max("cancel_no_contact").cast("int").alias("has_cancel_no_contact"),
    )


def indicator_aggregation(txn: DataFrame, acct_list: DataFrame) -> DataFrame:
    """The indicators of a (batch) transaction table, for comparison with
    the streamed result."""
    return combine_months(month_counts(txn), acct_list).select(*INDICATOR_COLUMNS)


def start_risk_indicators(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint_path: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    full_every: int = FULL_EVERY,
) -> StreamingQuery:
    """Start the indicator stream; each micro-batch appends its updated
    (account, month) counts, under its batch id, to the log below
    ``table_path``.  Every ``full_every`` batches the counts of all accounts are
    written as well, so readers never need more than that many batches."""
    counts = month_counts(transaction_stream(spark, source_dir, file_glob, max_files_per_trigger))

    def append(rows: DataFrame, batch_id: int, name: str) -> None:
        rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").partitionBy("batch_id").parquet(f"{table_path}/{name}")

    def append_updates(batch: DataFrame, batch_id: int) -> None:
        append(batch, batch_id, "updates")
        if (batch_id + 1) % full_every == 0:
            append(latest_counts(batch.sparkSession, table_path), batch_id, "full")

    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(append_updates)
        .queryName("risk_indicators")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def latest_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest logged counts of every (account, month): the last full set and
    the batches after it.  A batch that was written twice counts once."""
    updates = spark.read.parquet(f"{table_path}/updates")
    try:
        full = spark.read.parquet(f"{table_path}/full")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        log = updates  # no full set yet
    else:
        last = full.agg(F.max("batch_id")).first()[0]
        log = full.where(F.col("batch_id") == last).unionByName(updates.where(F.col("batch_id") > last))
    latest = log.groupBy(S.ACCT, "snap_ym").agg(F.max_by(F.struct(*MONTH_COUNTS), F.col("batch_id")).alias("r"))
    return latest.select(S.ACCT, "snap_ym", *[F.col("r")[c].alias(c) for c in MONTH_COUNTS])


def current_indicators(spark: SparkSession, table_path: str, acct_list: DataFrame) -> DataFrame:
    """The current indicators: the latest counts of every (account, month),
    combined per account with the snapshot flags."""
    return combine_months(latest_counts(spark, table_path), acct_list).select(*INDICATOR_COLUMNS)
