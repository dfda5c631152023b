"""Reply analysis reports over a folder of extract tables.

The batch reports are projections of the reply table.  The written reports
go to fresh folders under the session's checkpoint base: the analysis as
JSON lines, and the streaming analysis as a Parquet table with its stream
checkpoint beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from acctsentry.operators import responses as R
from acctsentry.session import job_dir
from acctsentry.schema import ANALYSIS_SCHEMA
from acctsentry.sources.sinks import read_json, write_json
from acctsentry.sources.tables import Tables, stream_path
from acctsentry.streaming.replies import read_reply_analysis, start_reply_analysis


def _replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    R.apply_parse_conf(spark)
    return Tables(spark, tables_dir).llm_replies


def parse_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.parse_responses(_replies(spark, tables_dir))


def extract_response_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.extract_response_text(_replies(spark, tables_dir))


def estimate_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.estimate_tokens(_replies(spark, tables_dir))


def lexicon_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.lexicon_sentiment(_replies(spark, tables_dir))


def analyze_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.analyze_responses(_replies(spark, tables_dir))


def analyze_reply_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analyse every reply, write the rows as UTF-8 JSON lines (null
    fields kept) and return the written rows read back."""
    path = job_dir(spark, "reply_analysis_json")
    write_json(R.analyze_responses(_replies(spark, tables_dir)), path)
    return read_json(spark, path, ANALYSIS_SCHEMA)


def stream_reply_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the reply table through the analysis into a Parquet table
    until every arrived reply is processed; return the table."""
    R.apply_parse_conf(spark)
    base = job_dir(spark, "reply_stream")
    query = start_reply_analysis(spark, stream_path(tables_dir, "llm_replies"), f"{base}/table", f"{base}/checkpoint")
    query.awaitTermination()
    return read_reply_analysis(spark, f"{base}/table").select(*R.ANALYSIS_COLUMNS)
