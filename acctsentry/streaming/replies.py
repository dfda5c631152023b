"""Reply analysis as a Structured Streaming job.

New reply files in a landing folder are read as a stream, analysed with
the same projection as the batch job and appended to a Parquet table.  The
file sink commits each micro-batch in its metadata log together with the
source offsets in the checkpoint, so a stop and restart resumes after the
last committed batch: no reply is lost or written twice.  Replies whose
payload repeats another's keep their own row (nothing is de-duplicated by
content).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from acctsentry import schema as S
from acctsentry.operators.responses import analyze_responses, apply_parse_conf
from acctsentry.sources.tables import BATCH_BYTES


def reply_stream(
    spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Reply files in the folder ``source_dir`` whose names match
    ``file_glob``, as a stream, oldest file first.  A micro-batch takes files up
    to :data:`BATCH_BYTES`, or ``max_files_per_trigger`` files if that is given."""
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    return (
        spark.readStream.schema(S.REPLY_SCHEMA)
        .option(*limit)
        .option("latestFirst", "false")
        .option("pathGlobFilter", file_glob)
        .parquet(source_dir)
    )


def start_reply_analysis(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint_path: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming analysis; with ``available_now`` it processes
    what has arrived and stops, otherwise it keeps polling."""
    apply_parse_conf(spark)
    analysed = analyze_responses(reply_stream(spark, source_dir, file_glob, max_files_per_trigger))
    writer = (
        analysed.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint_path)
        .queryName("reply_analysis")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_reply_analysis(spark: SparkSession, table_path: str) -> DataFrame:
    """The committed rows of the analysis table (the sink's log decides
    which files belong to it)."""
    return spark.read.parquet(table_path)
